"""The fact and the revenue views on a small made-up star.

The star is built by hand: a customer with two addresses (the primary one is
chosen), an order whose delivery arrives without its agent in the dimension
(its lines drop out), a NULL subtotal (counted as a line, skipped by sums),
a year with zero revenue before a year with revenue (growth NULL), and two
restaurants sharing a name (one group).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from dabba.operators.fact import order_item_fact
from dabba.plans import revenue

T0 = dt.datetime(2024, 1, 1)


def _dim(spark, key, rows, extra="", extra_cols=()):
    schema = f"{key} long{extra}, is_current boolean"
    return spark.createDataFrame([(*r, True) for r in rows], schema)


def small_star(spark):
    orders = spark.createDataFrame([
        (1, 10, 100, dt.datetime(2023, 3, 4, 10), T0),
        (2, 10, 101, dt.datetime(2024, 6, 1, 11), T0),
        (3, 11, 100, dt.datetime(2024, 6, 4, 12), T0),
        (4, 10, 100, dt.datetime(2024, 6, 3, 12), T0),
    ], "order_id long, customer_id_fk long, restaurant_id_fk long, order_date timestamp_ntz, _copy_data_ts timestamp_ntz")
    items = spark.createDataFrame([
        (1, 1, 1000, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), T0, T0),
        (2, 2, 1000, Decimal("2.50"), Decimal("10.00"), Decimal("25.00"), T0, T0),
        (3, 2, 1001, Decimal("1.00"), Decimal("5.00"), None, T0, T0),
        (4, 3, 1000, Decimal("1.00"), Decimal("15.00"), Decimal("15.00"), T0, T0),
        (5, 4, 1000, Decimal("1.00"), Decimal("50.00"), Decimal("50.00"), T0, T0),
    ], "order_item_id long, order_id_fk long, menu_id_fk long, quantity decimal(10,2), price decimal(10,2), "
       "subtotal decimal(10,2), modified_dt timestamp_ntz, _copy_data_ts timestamp_ntz")
    deliveries = spark.createDataFrame([
        (1, 1, 7, "Delivered", "20 minutes", T0, T0),
        (2, 2, 7, "Delivered", "25 minutes", T0, T0),
        (3, 3, 7, "Delivered", "5 minutes", T0, T0),
        (4, 4, 99, "Delivered", "1 hour", T0, T0),
    ], "delivery_id long, order_id_fk long, delivery_agent_id_fk long, delivery_status string, "
       "estimated_time string, modified_date timestamp_ntz, _copy_data_ts timestamp_ntz")
    dims = {
        "customer": _dim(spark, "customer_id", [(10,), (11,)]),
        "customer_address": spark.createDataFrame(
            [(50, 10, "No", True), (51, 10, "Yes", True), (52, 11, None, True)],
            "address_id long, customer_id_fk long, primary_flag string, is_current boolean"),
        "restaurant": spark.createDataFrame(
            [(100, 1, "Same Name", True), (101, 1, "Same Name", True)],
            "restaurant_id long, location_id_fk long, name string, is_current boolean"),
        "location": _dim(spark, "location_id", [(1,)]),
        "menu": _dim(spark, "menu_id", [(1000,), (1001,)]),
        "delivery_agent": _dim(spark, "delivery_agent_id", [(7,)]),
    }
    curated = {"orders": orders, "order_item": items, "delivery": deliveries}
    return order_item_fact(curated, dims), dims["restaurant"]


def test_lines_are_not_shuffled_for_what_orders_and_deliveries_refer_to(spark, capsys):
    fact, _ = small_star(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
    at = next(i for i, line in enumerate(plan) if "Scan" in line and "order_item_id" in line)
    shuffles, above = 0, depth(plan[at])
    for line in reversed(plan[1:at]):
        if depth(line) < above:
            above = depth(line)
            shuffles += line.lstrip(" :+-*").startswith("Exchange")
    assert shuffles == 4  # to be grouped, for menu items, for orders with their deliveries, and to be numbered


def test_lines_are_numbered_where_they_are_written(spark, capsys):
    fact, _ = small_star(spark)
    fact.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hash" in line or "Exchange range" in line]
    assert "order_month" in shuffles[0] and "REBALANCE" in shuffles[0]
    assert sum("order_month" in line or "bucket" in line for line in shuffles) == 1


def test_fact_binds_lines_and_drops_unresolved(spark):
    fact, _ = small_star(spark)
    rows = {r.order_item_id: r for r in fact.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[2].customer_address_id == 51 and rows[4].customer_address_id == 52
    assert rows[2].quantity == 3 and rows[2].order_month == "2024-06"
    assert len({r.order_item_fact_sk for r in rows.values()}) == 4


def test_top_k_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 7)], "restaurant_name string, total_revenue int")
    got = [r.restaurant_name for r in revenue.top_k(df, "total_revenue", "restaurant_name", 3).collect()]
    assert got == ["d", "a", "b"]
