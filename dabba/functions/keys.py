"""Surrogate and version keys.

``with_unique_ids`` gives rows unique, deterministic ids in one pass: a
hash bucket in the high bits and the row's rank inside its bucket below.

``with_dense_ids`` numbers rows densely without a global sort or a single-partition
window: rows are spread over hash buckets, the per-bucket counts (one small
row per bucket) give each bucket an offset, and a window partitioned by
bucket numbers the rows inside it.  The result is dense, unique and
deterministic - a retried task recomputes the same numbers - which
``monotonically_increasing_id`` is not after a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash buckets used to number rows; each bucket is numbered by one task.
DEFAULT_BUCKETS = 1024


def with_dense_ids(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int | Column = 1,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``name``: unique longs ``start, start + 1, ...`` for the rows of ``df``.

    ``order_by`` must identify a row (for example its key), so that numbering
    is repeatable.  ``start`` may be a literal or a one-row scalar column
    computed by Spark (for example a previous maximum + 1).
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_by]), F.lit(buckets))
    tagged = df.withColumn("_id_bucket", bucket)
    counts = tagged.groupBy("_id_bucket").agg(F.count(F.lit(1)).alias("_id_rows"))
    # At most `buckets` rows: a bounded broadcast.
    before = Window.orderBy("_id_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_id_bucket",
        F.coalesce(F.sum("_id_rows").over(before), F.lit(0)).alias("_id_offset"),
    )
    inside = Window.partitionBy("_id_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    first = F.lit(start) if isinstance(start, int) else start
    return (
        tagged.join(F.broadcast(offsets), "_id_bucket")
        .withColumn(name, (first + F.col("_id_offset") + F.row_number().over(inside) - 1).cast("long"))
        .drop("_id_bucket", "_id_offset")
    )


#: Bits of an id that number rows inside one bucket.
_ROW_BITS = 40


#: Column with the bucket that numbers a row, where rows are already dealt by it.
BUCKET = "_id_bucket"


def id_bucket(order_by: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    """The bucket in which :func:`with_unique_ids` numbers a row."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in order_by]), F.lit(buckets)).alias(BUCKET)


def with_unique_ids(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``name``: unique, deterministic longs in one pass over ``df``.

    An id is its row's hash bucket in the high bits and its rank inside the
    bucket (by ``order_by``) in the low 40 bits.  Unlike
    :func:`with_dense_ids` no per-bucket counts are needed, so the input is
    computed once; the ids are not dense.  A frame that brings its rows' buckets
    (:func:`id_bucket`) and is dealt by them is not shuffled again.
    """
    inside = Window.partitionBy(BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    dealt = df if BUCKET in df.columns else df.withColumn(BUCKET, id_bucket(order_by, buckets))
    return (dealt.withColumn(name, (F.col(BUCKET) * F.lit(1 << _ROW_BITS) + F.row_number().over(inside)).cast("long"))
            .drop(BUCKET))


def version_key(*cols: str | Column) -> Column:
    """A 64-bit key of a version from its business key and start time.

    Columns are hashed with their positions, so values cannot run together
    the way a plain concatenation does.
    """
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def date_key(d: Column) -> Column:
    """A day's key: ``yyyyMMdd`` as a long (unique per day)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")
