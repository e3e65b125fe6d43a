"""Table operators: curation, history, change feeds, calendar, fact and governance."""
