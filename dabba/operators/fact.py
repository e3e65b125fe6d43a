"""The order-item fact: one row per order line, bound to current dimensions.

Plan shape.  Lines, orders and deliveries are the large inputs; lines and
deliveries are dealt by order id and then reduced to one row per order-line or
order key.  Orders meet their customers and restaurants, and deliveries their
agents, before they meet the lines, so the many lines are not shuffled for these.
The dimension side is pre-joined among the (much smaller) dimensions -
restaurant with its location, customer with its chosen address - so each
lookup is met once.  Joins to dimensions are plain
equi-joins: adaptive execution broadcasts a side whose measured shuffle size
is under the broadcast threshold, and otherwise keeps a sort-merge join and
splits partitions of hot keys (a restaurant or menu item on a large share of
lines) with its skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT_COLUMNS = (
    "order_item_fact_sk", "order_item_id", "order_id", "customer_id", "customer_address_id",
    "restaurant_id", "location_id", "menu_id", "delivery_agent_id", "order_date",
    "order_month", "quantity", "price", "subtotal", "delivery_status", "estimated_time",
)

#: Declared schema of the stored fact (the partition column included).
FACT_SCHEMA = T.StructType([
    *[T.StructField(c, T.LongType()) for c in FACT_COLUMNS[:9]],
    T.StructField("order_date", T.DateType()),
    T.StructField("order_month", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("subtotal", T.DecimalType(10, 2)),
    T.StructField("delivery_status", T.StringType()),
    T.StructField("estimated_time", T.StringType()),
])

# Primary-flag values that mark a customer's primary address.
PRIMARY_FLAGS = ("Yes", "Y")


def one_line_per_item(order_item: DataFrame) -> DataFrame:
    """One curated line per (item, order): latest load, then modified time, then menu id."""
    rank = F.struct("_copy_data_ts", "modified_dt", "menu_id_fk")
    payload = F.struct("menu_id_fk", "quantity", "price", "subtotal")
    # Dealt by order, as the join with orders needs them, and only then grouped.
    return (order_item.select("order_item_id", "order_id_fk", "menu_id_fk", "quantity", "price", "subtotal", "_copy_data_ts", "modified_dt")
            .repartition("order_id_fk").groupBy("order_item_id", "order_id_fk")
            .agg(F.max_by(payload, rank).alias("_l"))
            .select("order_item_id", F.col("order_id_fk").alias("order_id"), "_l.*"))


def one_delivery_per_order(delivery: DataFrame) -> DataFrame:
    """One curated delivery per order: latest load, modified time, delivery id, agent."""
    rank = F.struct("_copy_data_ts", "modified_date", "delivery_id", "delivery_agent_id_fk")
    payload = F.struct("delivery_agent_id_fk", "delivery_status", "estimated_time")
    return (delivery.select("order_id_fk", "delivery_id", "delivery_agent_id_fk", "delivery_status", "estimated_time", "_copy_data_ts", "modified_date")
            .repartition("order_id_fk").groupBy("order_id_fk")
            .agg(F.max_by(payload, rank).alias("_d"))
            .select(F.col("order_id_fk").alias("order_id"), "_d.*"))


def chosen_address(address_dim: DataFrame) -> DataFrame:
    """One current address per customer: a primary one first, then the lowest id."""
    current = address_dim.filter(F.col("is_current") & F.col("customer_id_fk").isNotNull())
    rank = F.struct((~F.coalesce(F.col("primary_flag").isin(*PRIMARY_FLAGS), F.lit(False))).alias("p"),
                    F.col("address_id").alias("a"))
    return (current.groupBy("customer_id_fk")
            .agg(F.min(rank).alias("_r"))
            .select(F.col("customer_id_fk").alias("customer_id"),
                    F.col("_r.a").alias("customer_address_id")))


def _current_keys(dim: DataFrame, key: str, *extra: str) -> DataFrame:
    return dim.filter(F.col("is_current")).select(key, *extra)


def fact_rows(curated: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows before surrogate numbering.

    ``curated`` holds the curated ``orders``, ``order_item`` and ``delivery``
    tables; ``dims`` the history tables of ``customer``, ``customer_address``,
    ``restaurant``, ``location``, ``menu`` and ``delivery_agent``.  A line
    whose order, delivery or any dimension partner is missing drops out.
    """
    lines = one_line_per_item(curated["order_item"])
    orders = curated["orders"].select(
        "order_id", F.col("customer_id_fk").alias("customer_id"),
        F.col("restaurant_id_fk").alias("restaurant_id"), "order_date")
    deliveries = one_delivery_per_order(curated["delivery"])

    restaurants = (_current_keys(dims["restaurant"], "restaurant_id", "location_id_fk")
                   .withColumnRenamed("location_id_fk", "location_id")
                   .join(_current_keys(dims["location"], "location_id"), "location_id", "left_semi"))
    customers = (_current_keys(dims["customer"], "customer_id")
                 .join(chosen_address(dims["customer_address"]), "customer_id"))
    menus = _current_keys(dims["menu"], "menu_id")
    agents = _current_keys(dims["delivery_agent"], "delivery_agent_id")

    orders = orders.join(customers, "customer_id").join(restaurants, "restaurant_id")
    deliveries = deliveries.join(agents, F.col("delivery_agent_id_fk") == F.col("delivery_agent_id"), "left_semi")
    joined = (
        lines.join(orders, "order_id")
        .join(deliveries, "order_id")
        .join(menus, F.col("menu_id_fk") == F.col("menu_id"), "left_semi")
    )
    order_day = F.to_date("order_date")
    return joined.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "customer_address_id",
        "restaurant_id",
        "location_id",
        F.col("menu_id_fk").alias("menu_id"),
        F.col("delivery_agent_id_fk").alias("delivery_agent_id"),
        order_day.alias("order_date"),
        F.date_format(order_day, "yyyy-MM").alias("order_month"),
        F.round("quantity", 0).cast("long").alias("quantity"),
        "price",
        "subtotal",
        "delivery_status",
        "estimated_time",
    )


#: What an order line must lead to, in the order in which it is looked up.
PARTNERS = ("order", "delivery", "customer", "customer_address", "restaurant", "location", "menu", "delivery_agent")


def resolved_lines(curated: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Every order line with what it leads to, and the partners it lacks.

    Takes the same tables as :func:`fact_rows` and, through outer joins, keeps the
    lines that it drops.  ``missing_partners`` lists what a line lacks, in the order
    of :data:`PARTNERS`; it is empty for the lines of the fact.  A partner is only
    judged if the row that refers to it is there.  The other columns are those of
    the fact without its surrogate key.
    """
    here = F.lit(True)
    orders = curated["orders"].select(
        "order_id", F.col("customer_id_fk").alias("customer_id"), F.col("restaurant_id_fk").alias("restaurant_id"),
        "order_date", here.alias("_order"))
    found = {
        "customer_id": _current_keys(dims["customer"], "customer_id").withColumn("_customer", here)
        .join(chosen_address(dims["customer_address"]), "customer_id", "left"),
        "restaurant_id": _current_keys(dims["restaurant"], "restaurant_id", "location_id_fk").withColumn("_restaurant", here)
        .withColumnRenamed("location_id_fk", "location_id")
        .join(_current_keys(dims["location"], "location_id").withColumn("_location", here), "location_id", "left"),
        "menu_id": _current_keys(dims["menu"], "menu_id").withColumn("_menu", here),
        "delivery_agent_id": _current_keys(dims["delivery_agent"], "delivery_agent_id").withColumn("_agent", here),
    }
    for key in ("customer_id", "restaurant_id"):
        orders = orders.join(found[key], key, "left")
    deliveries = (one_delivery_per_order(curated["delivery"]).withColumn("_delivery", here)
                  .withColumnRenamed("delivery_agent_id_fk", "delivery_agent_id")
                  .join(found["delivery_agent_id"], "delivery_agent_id", "left"))
    joined = (one_line_per_item(curated["order_item"]).withColumnRenamed("menu_id_fk", "menu_id")
              .join(orders, "order_id", "left").join(deliveries, "order_id", "left")
              .join(found["menu_id"], "menu_id", "left"))
    order, delivery = F.col("_order").isNotNull(), F.col("_delivery").isNotNull()
    lacks = {
        "order": ~order,
        "delivery": order & ~delivery,
        "customer": order & F.col("_customer").isNull(),
        "customer_address": order & F.col("_customer").isNotNull() & F.col("customer_address_id").isNull(),
        "restaurant": order & F.col("_restaurant").isNull(),
        "location": order & F.col("_restaurant").isNotNull() & F.col("_location").isNull(),
        "menu": F.col("_menu").isNull(),
        "delivery_agent": order & delivery & F.col("_agent").isNull(),
    }
    day = F.to_date("order_date")
    return joined.select(
        "order_item_id", "order_id", "customer_id", "customer_address_id", "restaurant_id", "location_id", "menu_id",
        "delivery_agent_id", day.alias("order_date"), F.date_format(day, "yyyy-MM").alias("order_month"),
        F.round("quantity", 0).cast("long").alias("quantity"), "price", "subtotal", "delivery_status", "estimated_time",
        F.array_compact(F.array(*(F.when(lacks[name], F.lit(name)) for name in PARTNERS))).alias("missing_partners"))


def missing_lines(lines: DataFrame) -> DataFrame:
    """Order lines that never reach the fact, from :func:`resolved_lines`, and what each lacks."""
    return lines.where(F.size("missing_partners") > 0).select("order_item_id", "order_id", "menu_id", "subtotal", "missing_partners")


def order_item_fact(curated: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """The order-item fact with a unique ``order_item_fact_sk`` per line.

    Lines are dealt by order month, so that each task writes to few months, and
    numbered by the task that holds them: its number in the high bits, the line's
    rank below.
    """
    rows = fact_rows(curated, dims).hint("rebalance", "order_month").sortWithinPartitions("order_month", "order_id", "order_item_id")
    return rows.withColumn("order_item_fact_sk", F.monotonically_increasing_id()).select(*FACT_COLUMNS)
