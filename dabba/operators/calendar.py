"""The calendar dimension: one row per day from the first order to a given day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.functions.derive import day_name, iso_day_of_week
from dabba.functions.keys import date_key

CALENDAR_COLUMNS = ("date_dim_hk", "calendar_date", "year", "quarter", "month", "week",
                    "day_of_year", "day_of_week", "day_of_the_month", "day_name")


def calendar(orders: DataFrame, as_of: dt.date | str, order_date: str = "order_date") -> DataFrame:
    """Days from the earliest order date to ``as_of``, inclusive.

    ``orders`` is the curated orders table.  With no dated orders, or when the
    earliest is after ``as_of``, the calendar is the single day ``as_of``.
    The bound is a one-row aggregate; the day spine is generated from it with
    ``sequence`` and ``explode``, so no recursion or driver loop is involved.
    """
    last = F.lit(str(as_of)).cast("date")
    first = orders.agg(F.min(F.to_date(F.col(order_date))).alias("_first"))
    start = F.when(F.col("_first").isNull() | (F.col("_first") > last), last).otherwise(F.col("_first"))
    days = first.select(F.explode(F.sequence(start, last)).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        date_key(d).alias("date_dim_hk"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.dayofyear(d).alias("day_of_year"),
        iso_day_of_week(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_the_month"),
        day_name(d).alias("day_name"),
    )
