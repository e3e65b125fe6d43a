"""Operational reports over curated transaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Final delivery statuses; anything else is still open.
OUTCOMES = ("Delivered", "Canceled", "Failed")


def agent_delivery_outcomes(delivery: DataFrame) -> DataFrame:
    """Per delivery agent and month, orders by the outcome of their final delivery.

    Each order counts once, under the agent of its final delivery record (the
    latest load, then modified time, delivery id and agent - the record the
    order-item fact uses) and the month that delivery was created.  Columns:
    ``deliveries``, one count per outcome, ``open`` for the rest, and
    ``delivered_pct`` rounded half up to 2 places.  Orders are reduced with a
    partial aggregation before the per-agent grouping, so a busy agent's
    orders never meet in one task unaggregated.
    """
    rank = F.struct("_copy_data_ts", "modified_date", "delivery_id", "delivery_agent_id_fk")
    final = (delivery.groupBy("order_id_fk")
             .agg(F.max_by(F.struct("delivery_agent_id_fk", "delivery_status", "created_date"), rank)
                  .alias("_d"))
             .select(F.col("_d.delivery_agent_id_fk").alias("delivery_agent_id"),
                     F.date_format("_d.created_date", "yyyy-MM").alias("month"),
                     F.col("_d.delivery_status").alias("status")))
    status = F.col("status")
    counts = final.groupBy("delivery_agent_id", "month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(status == "Delivered").alias("delivered"),
        F.count_if(status == "Canceled").alias("canceled"),
        F.count_if(status == "Failed").alias("failed"),
        F.count_if(~F.coalesce(status.isin(*OUTCOMES), F.lit(False))).alias("open"),
    )
    pct = F.round(F.col("delivered").cast("decimal(20,0)") * 100 / F.col("deliveries").cast("decimal(20,0)"), 2)
    return counts.withColumn("delivered_pct", pct.cast("decimal(10,2)"))


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per order month, curated orders by status and their share of the month.

    ``month`` is ``yyyy-MM`` of the order date (NULL when it did not parse);
    statuses are compared exactly as stored.  The month total is a window over
    the grouped rows (one per month and status), never over order rows.
    """
    counts = (orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "status")
              .agg(F.count(F.lit(1)).alias("orders")))
    total = F.sum("orders").over(Window.partitionBy("month"))
    pct = F.round(F.col("orders").cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 2)
    return counts.withColumn("percentage", pct.cast("decimal(10,2)"))
