"""Analyses over the order-item fact and the curated tables around it."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.keys import with_unique_ids
from dabba.functions.parsing import lenient_timestamp
from dabba.operators.nearby import sites_nearby
from dabba.operators.versions_at import versions_at
from dabba.plans.revenue import MONEY, delivered_lines
from dabba.sources.feeds import FEEDS, FeedSpec

#: Minutes in each unit that a promised delivery time can use.
UNIT_MINUTES = {"minute": 1, "minutes": 1, "min": 1, "mins": 1, "hour": 60, "hours": 60}

#: Latitude, a comma and longitude in decimal degrees.
COORDINATES = r"^ *([+-]?(?:\d+\.?\d*|\.\d+)) *, *([+-]?(?:\d+\.?\d*|\.\d+)) *$"


def menu_price_at_sale(fact: DataFrame, orders: DataFrame, menu_history: DataFrame) -> DataFrame:
    """The price charged on each fact line next to the menu price in force when the order was placed.

    Every fact line appears once.  An order placed before the item's first version
    is held against that version; one without a time has no menu price.
    """
    timed = fact.select("order_item_id", "order_id", "menu_id", "price").join(
        orders.select("order_id", F.col("order_date").alias("order_time")), "order_id", "left")
    priced = versions_at(timed, "menu_id", F.col("order_time").cast("timestamp"), menu_history.withColumnRenamed("price", "_price"),
                         "menu_id", {"eff_start_date": "version_start", "_price": "menu_price"})
    return priced.select("order_item_id", "order_id", "menu_id", "order_time", "version_start", "price", "menu_price",
                         (F.col("price") - F.col("menu_price")).cast("decimal(11,2)").alias("price_gap"))


def revenue_cube(fact: DataFrame, locations: DataFrame, menus: DataFrame) -> DataFrame:
    """Delivered revenue by year, restaurant state and menu category, with all subtotals.

    In a subtotal, the flag of each dimension summed over is true, which tells it
    from a group whose value is NULL.  Undated lines are left out.

    An order has one year and one state, so it counts once in every subtotal over
    categories: lines are first reduced to one row per order and category, of which
    one is marked.  Sums over those rows replace distinct counts in all eight groupings.
    """
    lines = (delivered_lines(fact).where("order_date is not null")
             .join(locations.where("is_current").select("location_id", "state"), "location_id", "left")
             .join(menus.where("is_current").select("menu_id", "category"), "menu_id", "left")
             .select("order_id", F.year("order_date").alias("year"), "state", "category", "subtotal"))
    # Dealt by order once: the grouping and the window below both work within that.
    by_category = (lines.repartition("order_id").groupBy("order_id", "year", "state", "category")
                   .agg(F.sum("subtotal").alias("revenue"), F.count("*").alias("lines")))
    nth = F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
    marked = by_category.withColumn("first", (nth == 1).cast("long"))
    cube = marked.cube("year", "state", "category").agg(
        F.grouping("year").alias("y"), F.grouping("state").alias("s"), F.grouping("category").alias("c"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"), F.sum("first").alias("orders"), F.count("*").alias("in_category"),
        F.sum("lines").alias("line_count"))
    return cube.where("line_count is not null").select(
        "year", "state", "category", (F.col("y") == 1).alias("all_years"), (F.col("s") == 1).alias("all_states"),
        (F.col("c") == 1).alias("all_categories"), "total_revenue",
        F.when(F.col("c") == 1, F.col("orders")).otherwise(F.col("in_category")).alias("total_orders"), "line_count")


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each monthly cohort order again in each later month, and their revenue.

    A customer belongs to the month of the first delivered order.  Months without
    orders of the cohort have no row.
    """
    months = (delivered_lines(fact).where("order_date is not null")
              .groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("subtotal").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort").cast("int")
    cells = (months.withColumn("cohort", first).groupBy("cohort", since.alias("months_since"))
             .agg(F.count("*").alias("active_customers"), F.sum("revenue").cast(MONEY).alias("total_revenue")))
    # All customers of a cohort are active in its first month.
    size = F.first("active_customers").over(Window.partitionBy("cohort").orderBy("months_since"))
    share = F.round(F.col("active_customers").cast("decimal(18,0)") * 100 / F.col("cohort_size"), 2)
    return cells.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size", "active_customers",
        share.cast("decimal(5,2)").alias("retention_pct"), "total_revenue")


def late_arrival_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows of each raw feed and load day that arrived over a day after their business time, or before it.

    The business time is the modified time, or the created time if that does not parse.
    """
    def days(name: str, rows: DataFrame) -> DataFrame:
        created, modified = FEEDS[name].raw_fields[-2:]
        time = F.coalesce(lenient_timestamp(modified, zoneless=True), lenient_timestamp(created, zoneless=True))
        loaded = F.col("_copy_data_ts")
        return (rows.select(loaded, time.alias("time")).groupBy(F.lit(FEEDS[name].raw_table).alias("feed"), F.to_date(loaded).alias("load_day"))
                .agg(F.count("*").alias("row_count"), F.count_if(F.col("time") < loaded - F.expr("interval 24 hours")).alias("late_count"),
                     F.count_if(F.col("time") > loaded).alias("early_count"), F.count_if(F.col("time").isNull()).alias("undated_count")))

    return reduce(DataFrame.union, (days(name, rows) for name, rows in raw.items()))


def promised_minutes(text: str) -> F.Column:
    """``25 minutes``, ``-5 mins`` or ``1 hour`` as whole minutes; anything else NULL."""
    part = lambda number: F.regexp_extract(F.lower(F.trim(text)), r"^(-?\d+) ([a-z]+)$", number)
    units = F.create_map(*(F.lit(x) for pair in UNIT_MINUTES.items() for x in pair))
    # Text of another shape gives empty matches, which neither read as a number nor name a unit.
    return F.try_multiply(part(1).try_cast("long"), F.try_element_at(units, part(2)).cast("long"))


def delivery_fact(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Every delivery assignment with its order, promised and actual minutes, and the delay.

    A reassigned delivery has several rows.  ``is_final`` marks one row per order: the
    latest load, then modified time, delivery id and agent.
    """
    rank = F.struct("_copy_data_ts", "modified_date", "delivery_id", "delivery_agent_id_fk")
    final = deliveries.groupBy("order_id_fk").agg(F.max(rank).alias("_final"))
    micros = F.unix_micros(F.col("delivery_date").cast("timestamp")) - F.unix_micros(F.col("order_date").cast("timestamp"))
    joined = (deliveries.withColumn("_rank", rank).join(final, "order_id_fk")
              .join(orders.select(F.col("order_id").alias("order_id_fk"), "order_date", F.col("customer_id_fk").alias("customer_id"),
                                  F.col("restaurant_id_fk").alias("restaurant_id")), "order_id_fk", "left"))
    rows = joined.select(
        "delivery_id", F.col("order_id_fk").alias("order_id"), F.col("delivery_agent_id_fk").alias("delivery_agent_id"), "customer_id",
        F.col("customer_address_id_fk").alias("customer_address_id"), "restaurant_id", "order_date", "delivery_date", "delivery_status",
        promised_minutes("estimated_time").alias("estimated_minutes"), F.floor(micros / 60_000_000).alias("delivery_minutes"),
        (F.col("_rank") == F.col("_final")).alias("is_final"))
    numbered = with_unique_ids(rows, "delivery_fact_sk", ["delivery_id", "order_id", "delivery_agent_id"])
    return numbered.select("delivery_fact_sk", *rows.columns[:-2], "delivery_minutes",
                           F.try_subtract("delivery_minutes", "estimated_minutes").alias("delay_minutes"), "is_final")


def delivery_coverage(addresses: DataFrame, restaurants: DataFrame, range_km: float = 5.0) -> DataFrame:
    """Active restaurants within delivery range of every customer address, and the nearest one however far.

    An address whose coordinates name no place has NULL in all three columns.
    """
    part = lambda number: F.regexp_extract("coordinates", COORDINATES, number).try_cast("double")
    places = addresses.select("address_id", F.col("customer_id_fk").alias("customer_id"), part(1).alias("lat"), part(2).alias("lon"))
    sites = restaurants.where(F.lower(F.trim("active_flag")) == "yes").select(
        F.col("restaurant_id").alias("site_id"), F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    return sites_nearby(places, sites, range_km).select(
        "address_id", "customer_id", F.col("in_range").alias("restaurants_in_range"), F.col("nearest_id").alias("nearest_restaurant_id"),
        "nearest_km")


def menu_items_bought_together(fact: DataFrame, menus: DataFrame) -> DataFrame:
    """Pairs of menu items that share an order, and how much more often than chance would have it.

    Equal baskets are counted first, so a popular combination is paired up once.
    ``lift`` is 1 for items that are ordered independently of each other.
    """
    baskets = (fact.where("menu_id is not null").groupBy("order_id").agg(F.sort_array(F.collect_set("menu_id")).alias("items"))
               .groupBy("items").agg(F.count("*").alias("orders")))
    single = baskets.select(F.explode("items").alias("menu_id"), "orders").groupBy("menu_id").agg(F.sum("orders").alias("orders"))
    named = single.join(menus.select("menu_id", "item_name"), "menu_id", "left")
    side = lambda letter: named.select(F.col("menu_id").alias(f"menu_id_{letter}"), F.col("item_name").alias(f"item_name_{letter}"),
                                       F.col("orders").alias(f"orders_{letter}"))
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = (baskets.select("items", "orders", F.posexplode("items").alias("place", "menu_id_a"))
             .select("menu_id_a", F.explode(later).alias("menu_id_b"), "orders")
             .groupBy("menu_id_a", "menu_id_b").agg(F.sum("orders").alias("orders_together")))
    everything = baskets.agg(F.sum("orders").alias("_all"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(side("a"), "menu_id_a").join(side("b"), "menu_id_b").join(F.broadcast(everything))
            .select("menu_id_a", "menu_id_b", "item_name_a", "item_name_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("_all") / chance).alias("lift")))


def _typing_loss(spec: FeedSpec, rows: DataFrame) -> DataFrame:
    typed = [replace(column, strict=False) for column in spec.columns if column.spark_type != "string"]
    texts = F.array(*(F.struct(F.lit(column.raw).alias("column_name"), F.col(column.raw).isNotNull().cast("long").alias("present"),
                               F.when(column.expr().isNull(), F.col(column.raw)).alias("lost")) for column in typed))
    # Readable texts fall into one group a column before anything is shuffled.
    counted = rows.select(F.inline(texts)).groupBy("column_name", "lost").agg(F.sum("present").alias("times"))
    # A column of an empty table is reported too.
    names = rows.sparkSession.range(1).select(F.explode(F.array(*(F.lit(column.raw) for column in typed))).alias("column_name"),
                                              F.lit(None).cast("string").alias("lost"), F.lit(0).cast("long").alias("times"))
    most = F.min(F.when(F.col("lost").isNotNull(), F.struct(-F.col("times"), "lost")))
    return counted.union(names).groupBy(F.lit(spec.raw_table).alias("table_name"), "column_name").agg(
        F.sum("times").alias("text_count"), F.coalesce(F.sum(F.when(F.col("lost").isNotNull(), F.col("times"))), F.lit(0)).alias("lost_count"),
        F.count("lost").alias("distinct_lost"), most["lost"].alias("top_lost_text"))


def typing_loss_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per typed column of each raw feed, the texts that cannot be read as its type, and the most frequent one.

    Of equally frequent texts the first in code point order is named.
    """
    return reduce(DataFrame.union, (_typing_loss(FEEDS[name], rows) for name, rows in raw.items()))
