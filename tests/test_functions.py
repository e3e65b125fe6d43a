"""Parsers, derived attributes and keys on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dabba.functions import (
    city_tier,
    day_type,
    lenient_date,
    lenient_decimal,
    lenient_long,
    lenient_timestamp,
    parse_boolean,
    state_code,
    strict,
    with_dense_ids,
)


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_numbers(spark):
    assert _one(spark, lenient_long, ["4.5", " 12 ", "-4.5", "two", "", None, "1,200", "99999999999999999999"]) == \
        [5, 12, -5, None, None, None, None, None]
    assert _one(spark, lambda c: lenient_decimal(c, 10, 2), ["12.345", " 120 ", "Tk 250", "N/A", "1.0"]) == \
        [Decimal("12.35"), Decimal("120.00"), None, None, Decimal("1.00")]


def test_lenient_times_and_dates(spark):
    got = _one(spark, lenient_timestamp, ["2024-01-02 03:04:05", "2024-01-02T03:04:05.123456",
                                          "2024-01-02", "2024-02-30 00:00:00", "junk", None])
    assert got[:2] == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 123456)]
    assert got[2:] == [None, None, None, None]
    assert _one(spark, lenient_date, ["2000-01-31", "2000-01-31 10:00:00", "31/01/2000"]) == \
        [dt.date(2000, 1, 31), None, None]


def test_boolean_is_exact_text(spark):
    assert _one(spark, parse_boolean, ["true", "FALSE", "True", " true", "yes", "1", None]) == \
        [True, False, True, None, None, None, None]


def test_strict_fails_on_unparsable_text(spark):
    ok = _one(spark, lambda c: strict(lenient_long(c), c, "id"), ["1", None])
    assert ok == [1, None]
    with pytest.raises(Exception, match="cannot parse id"):
        _one(spark, lambda c: strict(lenient_long(c), c, "id"), ["x"])


def test_location_attributes(spark):
    assert _one(spark, state_code, ["Dhaka", "Chattogram", "Sylhet", "Khulna", "Rajshahi", "dhaka", None]) == \
        ["DH", "CTG", "SYL", "KHU", "RAJ", None, None]
    assert _one(spark, city_tier, ["Dhaka", "Sylhet", "Barishal", None]) == ["Tier-1", "Tier-2", "Tier-3", "Tier-3"]


def test_day_type(spark):
    days = [dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 3)]
    assert _one(spark, day_type, days, "date") == ["Weekend", "Weekend", "Weekday"]


def test_dense_ids_are_unique_and_dense(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 10007)
    got = with_dense_ids(df, "sk", ["k"], start=10, buckets=16).select("sk").collect()
    assert sorted(r.sk for r in got) == list(range(10, 5010))


def test_masks_tags_and_uniqueness(spark):
    from dabba.operators import governance

    # Made-up customer rows for the test.
    df = spark.createDataFrame([(1, "a@x.example", "017", None), (1, None, "018", "F")],
                               "id long, email string, mobile string, gender string")
    tagged = governance.tag_columns(df, {"email": "EMAIL", "mobile": "PII", "gender": "PII"})
    masked = governance.mask_columns(tagged)
    assert [tuple(r) for r in masked.collect()] == [(1, "** EMAIL **", "** PII **", "** PII **")] * 2
    assert governance.column_tags(masked) == {"email": "EMAIL", "mobile": "PII", "gender": "PII"}
    assert [tuple(r) for r in governance.check_unique(df, ["id"]).collect()] == [(1, 2)]
    assert governance.check_unique(df, ["id", "mobile"]).count() == 0


def test_unique_ids_are_unique_and_repeatable(spark):
    from dabba.functions import with_unique_ids

    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 10007)
    first = {r.k: r.sk for r in with_unique_ids(df, "sk", ["k"], buckets=16).collect()}
    again = {r.k: r.sk for r in with_unique_ids(df.repartition(3), "sk", ["k"], buckets=16).collect()}
    assert len(set(first.values())) == 5000 and first == again
