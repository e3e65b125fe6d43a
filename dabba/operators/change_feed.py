"""Net changes between two states of a keyed table.

A key new in ``after`` gives one ``INSERT`` row (``_is_update`` false).  A key
whose compared columns differ (null-safe) gives a ``DELETE`` row with the
before values and an ``INSERT`` row with the after values, both flagged as
an update.  A key only in ``before`` gives a ``DELETE`` row (not an update).
Unchanged keys give nothing.  One full outer join on the key does the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Rows ``keys, _action, _is_update, columns`` describing ``before -> after``."""
    b = before.select(*keys, F.struct(*columns).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*keys, F.struct(*columns).alias("_a"), F.lit(True).alias("_in_a"))
    joined = b.join(a, list(keys), "full_outer")
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    in_a = F.coalesce(F.col("_in_a"), F.lit(False))
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}"))
    update = in_b & in_a & differs
    images = F.array(
        F.when(update | (in_b & ~in_a),
               F.struct(F.lit("DELETE").alias("_action"), update.alias("_is_update"),
                        F.col("_b").alias("_v"))),
        F.when(update | (in_a & ~in_b),
               F.struct(F.lit("INSERT").alias("_action"), update.alias("_is_update"),
                        F.col("_a").alias("_v"))),
    )
    exploded = joined.select(*keys, F.explode(images).alias("_img")).filter(F.col("_img").isNotNull())
    return exploded.select(*keys, "_img._action", "_img._is_update",
                           *[F.col(f"_img._v.{c}").alias(c) for c in columns])
