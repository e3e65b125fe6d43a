"""dabba: a Spark-native food-delivery analytics warehouse.

Raw CSV feeds are loaded with file lineage, typed and upserted into curated
tables, versioned into type-2 dimensions, joined into an order-item star and
summarised into revenue views, dimension KPIs and dashboard datasets.  Every
step is an ordinary DataFrame function, so batch jobs and Structured
Streaming micro-batches share the same code.

Subpackages:

* ``functions`` - column expressions: lenient and strict parsing, derived
  attributes, surrogate and version keys.
* ``sources`` - feed specifications, staged CSV loading with lineage, stage
  listing and positional queries, CSV export.
* ``operators`` - curation (ordered upserts), type-2 history, change feeds,
  the calendar, the order-item fact, governance checks and masks.
* ``plans`` - revenue views, dimension KPIs, dashboard datasets, load reports
  and the end-to-end warehouse run.
* ``streaming`` - file-stream ingest and incremental curation, history and
  fact refresh with checkpoints.
"""

from dabba.session import get_session

__all__ = ["get_session"]
