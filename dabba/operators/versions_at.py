"""As-of join: the version of a key that was valid at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions_at(rows: DataFrame, key: str, at: Column, history: DataFrame, history_key: str, values: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the version of ``key`` that was valid at time ``at``.

    ``history`` holds one row per version, with ``eff_start_date`` and
    ``eff_end_date``; ``values`` maps its columns to new names.  A time before the
    first version takes the first one.  Rows keep their number: the versions of a
    key follow one another without overlap, and rows without a time or without any
    version get NULLs.

    This is an equality join with the interval as a further condition, so a key on very many
    rows is split or broadcast like in any join, and no row is ever multiplied by its versions.
    """
    first = F.lag("eff_start_date").over(Window.partitionBy(history_key).orderBy("eff_start_date")).isNull()
    versions = history.select(
        F.col(history_key).alias("_key"), F.when(~first, F.col("eff_start_date")).alias("_from"), F.col("eff_end_date").alias("_until"),
        *(F.col(name).alias(new) for name, new in values.items()))
    valid = ((F.col("_key") == F.col(key)) & F.col("_at").isNotNull()
             & (F.col("_from").isNull() | (F.col("_from") <= F.col("_at")))
             & (F.col("_until").isNull() | (F.col("_at") < F.col("_until"))))
    return rows.withColumn("_at", at).join(versions, valid, "left").drop("_at", "_key", "_from", "_until")
