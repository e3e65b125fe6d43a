"""Declared schemas of the stored warehouse tables.

A table's columns, types, comments and tags are derived from its feed's
specification, so they are stated once.  :func:`conform` holds a frame against
the declaration before it is written; the comments and tags go into the stored
files with the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dabba.operators.fact import FACT_SCHEMA
from dabba.sources.feeds import DIMENSION_FEEDS, FEEDS, FeedSpec

#: Types of the columns that curation derives instead of reading them.
DERIVED_TYPES = {"state_code": "string", "is_union_territory": "boolean", "capital_city_flag": "boolean", "city_tier": "string"}

_CALENDAR = ("date_dim_hk long, calendar_date date, year int, quarter int, month int, week int, day_of_year int, "
             "day_of_week int, day_of_the_month int, day_name string")

COMMENTS = {
    "_sk": "surrogate key, kept by every later load",
    "_stg_file_name": "staged file that last changed the row",
    "_copy_data_ts": "load that last changed the row",
    "eff_start_date": "load from which the version is valid",
    "eff_end_date": "load that replaced the version; NULL while it is current",
    "is_current": "true for the newest version of a key",
}


_TYPES = {"string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(), "boolean": T.BooleanType(), "date": T.DateType(),
          "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(), "array<string>": T.ArrayType(T.StringType())}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        return T.DecimalType(*map(int, name[len("decimal("):-1].split(",")))
    return _TYPES[name]


def table_schema(columns: str) -> T.StructType:
    """A schema from ``name type`` pairs, without needing a session as Spark's own parser does."""
    return T.StructType([T.StructField(name, _type(kind)) for name, kind in (c.split() for c in columns.split(", "))])


def _schema(columns: dict[str, str], tags: dict[str, str], comments: dict[str, str]) -> T.StructType:
    fields = table_schema(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    for field in fields:
        notes = {"comment": comments.get(field.name), "tag": tags.get(field.name)}
        field.metadata = {key: value for key, value in notes.items() if value}
    return fields


def _business(spec: FeedSpec) -> dict[str, str]:
    typed = {c.name: c.spark_type for c in spec.columns}
    return {name: typed.get(name) or DERIVED_TYPES[name] for name in spec.curated_columns}


def _comments(spec: FeedSpec) -> dict[str, str]:
    read = {c.name: f"from the feed's {c.raw}" for c in spec.columns}
    return {**{name: "derived from state and city" for name in DERIVED_TYPES}, **read, **COMMENTS}


def curated_schema(spec: FeedSpec) -> T.StructType:
    """Columns of a feed's curated table."""
    tail = {"_sk": "long", "_stg_file_name": "string", "_copy_data_ts": "timestamp_ntz"}
    return _schema(_business(spec) | tail, spec.tags, _comments(spec))


def history_schema(spec: FeedSpec) -> T.StructType:
    """Columns of a dimension feed's history table."""
    known = _business(spec) | {spec.history_key: "long", "eff_start_date": "timestamp", "eff_end_date": "timestamp", "is_current": "boolean"}
    return _schema({name: known[name] for name in spec.history_columns}, spec.tags,
                   _comments(spec) | {spec.history_key: "key of the version"})


#: Schema of every published warehouse table by its name.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    **{f"curate_{name}": curated_schema(spec) for name, spec in FEEDS.items()},
    **{f"history_{name}": history_schema(FEEDS[name]) for name in DIMENSION_FEEDS},
    "calendar_dim": table_schema(_CALENDAR),
    "order_item_fact": FACT_SCHEMA,
}

#: Columns that identify a row of each published table.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    **{f"curate_{name}": spec.keys for name, spec in FEEDS.items()},
    **{f"history_{name}": (*FEEDS[name].keys, "eff_start_date") for name in DIMENSION_FEEDS},
    "calendar_dim": ("calendar_date",),
    "order_item_fact": ("order_item_id", "order_id"),
}


def conform(frame: DataFrame, schema: T.StructType, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``frame`` with the declared notes on its columns; fails if a name, type or place departs from the declaration.

    Columns named in ``keep`` follow the declared ones and are not checked.
    """
    found = [(f.name, f.dataType) for f in frame.schema.fields if f.name not in keep]
    wanted = [(f.name, f.dataType) for f in schema.fields]
    if found != wanted:
        off = [f"{a} instead of {b}" for a, b in zip(found, wanted, strict=False) if a != b] or [f"{len(found)} columns instead of {len(wanted)}"]
        raise ValueError(f"{table} departs from its declared schema: {'; '.join(off)}")
    return frame.select(*(F.col(f"`{f.name}`").alias(f.name, metadata=f.metadata) for f in schema.fields), *keep)
