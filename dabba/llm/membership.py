"""A filter of fixed size for rows whose key may be in another table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter; with more keys it lets more rows pass, and never too few.
FILTER_BITS = 1 << 23
_PAGE = 1 << 15


def maybe_in(column: str, keys: DataFrame) -> Column:
    """True for every value that ``keys`` (one column) holds, and for few others.

    One megabyte of bits reaches the driver and the tasks, however many keys
    there are.  Use it before a join to keep rows without a partner out of the
    shuffle.
    """
    name = keys.columns[0]
    place = F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BITS))
    pages = (keys.select(place.alias("p")).groupBy(F.floor(F.col("p") / _PAGE).alias("page"))
             .agg(F.bitmap_construct_agg(F.col("p") % _PAGE).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // _PAGE, _PAGE // 8), np.uint8)
    for row in pages:
        bits[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits.ravel())

    def hit(places: pd.Series) -> pd.Series:
        at = places.fillna(0).to_numpy(np.int64)
        return pd.Series((shared.value[at >> 3] >> (at & 7)) & 1 == 1)

    return F.pandas_udf(hit, "boolean")(F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS)))


def without(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not among ``keys`` (one column); only likely matches are shuffled."""
    name = keys.columns[0]
    likely = maybe_in(column, keys)
    doubtful = rows.where(likely & F.col(column).isNotNull())
    gone = keys.select(F.col(name).alias("_gone"))
    return (rows.where(~likely | F.col(column).isNull())
            .union(doubtful.join(gone, doubtful[column] == gone["_gone"], "left_anti")))


def mark_likely(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_likely``: true for every value of ``column`` in ``keys`` (first column), and for few others.

    The filter of fixed size is tested with SQL functions alone, as a broadcast
    join with its at most 256 pages.
    """
    place = lambda name: F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BITS))
    pages = (keys.select(place(keys.columns[0]).alias("p")).groupBy(F.floor(F.col("p") / _PAGE).alias("_page"))
             .agg(F.bitmap_construct_agg(F.col("p") % _PAGE).alias("_bits")))
    at = place(column) % _PAGE
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    set_ = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return (rows.join(F.broadcast(pages), F.floor(place(column) / _PAGE) == F.col("_page"), "left")
            .select(*(F.col(f"`{n}`") for n in rows.columns), F.coalesce(set_, F.lit(False)).alias("_likely")))


def attach(rows: DataFrame, column: str, facts: DataFrame) -> DataFrame:
    """Left join of ``rows`` with ``facts`` on its first column, shuffling only likely matches.

    ``facts`` holds each key once.  It grows with the rows, so it is merged with
    them and never broadcast, whatever the planner takes its size for.
    """
    key, *values = facts.columns
    names = [F.col(f"`{n}`") for n in rows.columns]
    marked = mark_likely(rows, column, facts)
    facts = facts.withColumnRenamed(key, "_key")
    found = marked.where("_likely").join(facts.hint("merge"), F.col(f"`{column}`") == F.col("_key"), "left")
    alone = marked.where("not _likely").select(*names, *(F.lit(None).cast(facts.schema[v].dataType).alias(v) for v in values))
    return found.select(*names, *values).union(alone)
