"""Revenue views over delivered order lines of the order-item fact.

Every view aggregates fact rows whose ``delivery_status`` is exactly
``Delivered`` (the order's own status is not consulted), with calendar values
taken from the line's order date.  The shared measures:

* ``total_revenue`` - sum of line subtotals (NULL subtotals are skipped);
* ``total_orders`` - distinct order ids;
* ``avg_revenue_per_order`` - revenue / orders, 2 places, half up;
* ``avg_revenue_per_item`` - revenue / number of lines (NULL subtotals count
  as lines), 2 places, half up;
* ``max_order_value`` - the largest line subtotal.

Aggregates run partially on the map side; the growth windows run over the
aggregated rows only (a handful per year), never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.derive import day_name, day_type

DELIVERED = "Delivered"
MONEY = "decimal(20,2)"


def months_between(fact: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Fact rows of orders from one (year, month) to another; other partitions of a stored fact are not read."""
    return fact.filter(F.col("order_month").between(*("{:04d}-{:02d}".format(*month) for month in (first, last))))


def delivered_lines(fact: DataFrame) -> DataFrame:
    """Fact rows whose delivery status is exactly Delivered."""
    return fact.filter(F.col("delivery_status") == DELIVERED)


def rounded_ratio(a: Column, b: Column) -> Column:
    """``round(a / b, 2)`` half up as ``decimal(20,2)``; NULL when ``b`` is 0 or NULL."""
    return F.round(a / F.nullif(b, F.lit(0)), 2).cast(MONEY)


def _measures(with_max: bool = True) -> list[Column]:
    cols = [
        F.sum("subtotal").cast(MONEY).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("_lines"),
    ]
    if with_max:
        cols.append(F.max("subtotal").alias("max_order_value"))
    return cols


def _finish(agg: DataFrame, keys: list[str], with_max: bool = True) -> DataFrame:
    out = [
        *keys,
        "total_revenue",
        "total_orders",
        rounded_ratio(F.col("total_revenue"), F.col("total_orders").cast("decimal(20,0)"))
        .alias("avg_revenue_per_order"),
        rounded_ratio(F.col("total_revenue"), F.col("_lines").cast("decimal(20,0)"))
        .alias("avg_revenue_per_item"),
    ]
    if with_max:
        out.append("max_order_value")
    return agg.select(*out)


def growth_pct(value: str, order: list[str], partition: list[str] | None = None) -> Column:
    """(value - previous) / previous x 100, 2 places, against the previous present row.

    NULL when there is no previous row or it is 0.  Rows whose period is
    unknown (a NULL order date) neither have nor serve as a previous row.
    """
    w = Window.partitionBy(*(partition or []), F.col(order[0]).isNull()).orderBy(*order)
    prev = F.lag(value).over(w)
    return F.round((F.col(value) - prev) / F.nullif(prev, F.lit(0)) * 100, 2).cast(MONEY)


def _calendar(lines: DataFrame) -> DataFrame:
    d = F.col("order_date")
    return lines.withColumns({
        "year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d),
        "day_name": day_name(d), "day_type": day_type(d),
    })


def revenue_yearly(fact: DataFrame) -> DataFrame:
    """Yearly measures with growth against the previous present year."""
    agg = _calendar(delivered_lines(fact)).groupBy("year").agg(*_measures())
    return (_finish(agg, ["year"])
            .withColumn("revenue_growth_pct", growth_pct("total_revenue", ["year"]))
            .orderBy("year"))


def revenue_monthly(fact: DataFrame) -> DataFrame:
    """Monthly measures with growth against the previous present month of the year."""
    agg = _calendar(delivered_lines(fact)).groupBy("year", "month").agg(*_measures())
    return (_finish(agg, ["year", "month"])
            .withColumn("revenue_growth_pct", growth_pct("total_revenue", ["month"], ["year"]))
            .orderBy("year", "month"))


def revenue_daily(fact: DataFrame) -> DataFrame:
    """Measures per year, month and day of month present in the data."""
    agg = _calendar(delivered_lines(fact)).groupBy("year", "month", "day").agg(*_measures())
    return _finish(agg, ["year", "month", "day"]).orderBy("year", "month", "day")


def revenue_by_day_name(fact: DataFrame) -> DataFrame:
    """Measures per year, month and full weekday name; names sort alphabetically."""
    agg = _calendar(delivered_lines(fact)).groupBy("year", "month", "day_name").agg(*_measures())
    return _finish(agg, ["year", "month", "day_name"]).orderBy("year", "month", "day_name")


def with_restaurant_name(lines: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    """Attach the name of each line's restaurant version (the one current at load)."""
    names = restaurant_dim.filter(F.col("is_current")).select(
        "restaurant_id", F.col("name").alias("restaurant_name"))
    return lines.join(names, "restaurant_id")


def revenue_monthly_by_restaurant(fact: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    """Monthly measures per restaurant name; namesakes form one group."""
    lines = with_restaurant_name(_calendar(delivered_lines(fact)), restaurant_dim)
    agg = lines.groupBy("year", "month", "restaurant_name").agg(*_measures())
    return _finish(agg, ["year", "month", "restaurant_name"]).orderBy("year", "month", "restaurant_name")


def revenue_weekday_weekend(fact: DataFrame) -> DataFrame:
    """Revenue split into Weekday and Weekend (Saturday and Sunday)."""
    agg = _calendar(delivered_lines(fact)).groupBy("day_type").agg(*_measures(with_max=False))
    return _finish(agg, ["day_type"], with_max=False).orderBy("day_type")


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending (NULL last), ties by ``key``."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first()).limit(k)


def revenue_top_restaurants(fact: DataFrame, restaurant_dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` restaurant names with the highest delivered revenue; no calendar involved."""
    lines = with_restaurant_name(delivered_lines(fact), restaurant_dim)
    agg = lines.groupBy("restaurant_name").agg(*_measures(with_max=False))
    ranked = _finish(agg, ["restaurant_name"], with_max=False).drop("avg_revenue_per_item")
    return top_k(ranked, "total_revenue", "restaurant_name", k)


#: The seven published views and what they need besides the fact.
VIEWS = {
    "revenue_yearly": revenue_yearly,
    "revenue_monthly": revenue_monthly,
    "revenue_daily": revenue_daily,
    "revenue_by_day_name": revenue_by_day_name,
    "revenue_monthly_by_restaurant": revenue_monthly_by_restaurant,
    "revenue_weekday_weekend": revenue_weekday_weekend,
    "revenue_top_restaurants": revenue_top_restaurants,
}

#: Views that also read the restaurant history.
NEEDS_RESTAURANTS = ("revenue_monthly_by_restaurant", "revenue_top_restaurants")


def view(name: str, fact: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    """Compute a published view by name."""
    fn = VIEWS[name]
    return fn(fact, restaurant_dim) if name in NEEDS_RESTAURANTS else fn(fact)


def register_views(fact: DataFrame, restaurant_dim: DataFrame) -> list[str]:
    """Publish the seven views as temporary views, so SQL can query them by name."""
    for name in VIEWS:
        view(name, fact, restaurant_dim).createOrReplaceTempView(name)
    return list(VIEWS)
