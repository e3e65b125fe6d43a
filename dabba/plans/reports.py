"""Load reports over raw tables: load history, row counts and pending rows.

A raw table's lineage columns record every load: the staged file, its
content key and the load time.  A consumer's cursor is the load time it
consumed last; rows loaded after it are pending.  Reading pending rows never
moves a cursor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ts(value: dt.datetime | str) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def load_history(raw: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Loads since ``since``: file, content key, load time and rows loaded.

    A file loaded twice gives two rows that differ in load time.
    """
    return (raw.filter(F.col("_copy_data_ts") >= _ts(since))
            .groupBy("_stg_file_name", "_stg_file_md5", "_copy_data_ts")
            .agg(F.count(F.lit(1)).alias("row_count")))


def pending_rows(raw: DataFrame, cursor: dt.datetime | str) -> DataFrame:
    """Rows loaded strictly after ``cursor``, all columns, repeats kept."""
    return raw.filter(F.col("_copy_data_ts") > _ts(cursor))


def feed_row_counts(raw: DataFrame, feed: str, cursor: dt.datetime | str) -> DataFrame:
    """One row: all rows, rows pending after ``cursor`` and distinct files of a feed.

    An empty table gives zeros.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_copy_data_ts") > _ts(cursor)).alias("pending_count"),
        F.count_distinct("_stg_file_name").alias("file_count"),
    ).select(F.lit(feed).alias("feed"), "row_count", "pending_count", "file_count")
