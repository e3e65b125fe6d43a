"""Feed specifications, raw tables, staged CSV loading and CSV export."""
