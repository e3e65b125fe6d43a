"""Prices at sale, deliveries, subtotals, the catalog and the CSV export on made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dabba.operators.fact import missing_lines, resolved_lines
from dabba.operators.versions_at import versions_at
from dabba.plans import catalog, insights
from dabba.sources.schemas import WAREHOUSE_TABLES, conform, table_schema

DAY = dt.datetime(2024, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_versions_at_the_edges_of_their_intervals(spark):
    history = spark.createDataFrame([(1, day(1), day(3), "a"), (1, day(3), None, "b"), (2, day(9), None, "c")],
                                    "k long, eff_start_date timestamp, eff_end_date timestamp, name string")
    times = [(1, 0), (1, 1), (1, 2), (1, 3), (1, 50), (2, 1), (3, 1)]
    rows = spark.createDataFrame([(k, day(n)) for k, n in times] + [(1, None), (None, day(1))], "id long, t timestamp")
    found = versions_at(rows, "id", F.col("t"), history, "k", {"name": "version"}).collect()
    assert sorted(((r.id or 0, r.t and (r.t - DAY).days, r.version) for r in found), key=str) == sorted(
        [(1, 0, "a"), (1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (1, 50, "b"), (2, 1, "c"), (3, 1, None), (1, None, None), (0, 1, None)], key=str)


def test_promised_minutes(spark):
    texts = {"25 minutes": 25, "-5 Mins": -5, " 1 hour ": 60, "2 HOURS": 120, "1 minute": 1, "min": None, "1.5 hours": None,
             "10": None, "10  minutes": None, "3 days": None, "99999999999999999999 min": None, "9223372036854775807 hours": None, None: None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", insights.promised_minutes("t").alias("m"))
    assert {r.t: r.m for r in rows.collect()} == texts


def test_delivery_fact_has_one_final_row_an_order(spark):
    deliveries = spark.createDataFrame([
        (1, 10, 5, "Assigned", "20 minutes", 3, None, day(1), day(1)),
        (1, 10, 6, "Delivered", "20 minutes", 3, day(1) + dt.timedelta(minutes=44, seconds=59), day(2), day(2)),
        (2, 11, 5, "Failed", None, None, day(1), day(1), None),
    ], "delivery_id long, order_id_fk long, delivery_agent_id_fk long, delivery_status string, estimated_time string, "
       "customer_address_id_fk long, delivery_date timestamp_ntz, _copy_data_ts timestamp_ntz, modified_date timestamp_ntz")
    orders = spark.createDataFrame([(10, day(1), 7, 8)], "order_id long, order_date timestamp_ntz, customer_id_fk long, restaurant_id_fk long")
    rows = {(r.delivery_id, r.delivery_agent_id): r for r in insights.delivery_fact(deliveries, orders).collect()}
    assert (rows[1, 6].delivery_minutes, rows[1, 6].delay_minutes, rows[1, 6].is_final, rows[1, 6].customer_id) == (44, 24, True, 7)
    assert (rows[1, 5].delivery_minutes, rows[1, 5].is_final) == (None, False)
    assert (rows[2, 5].order_date, rows[2, 5].is_final) == (None, True)
    assert len({r.delivery_fact_sk for r in rows.values()}) == 3


def fact_lines(spark, rows):
    """Delivered fact lines: order, customer, location, menu item, date, subtotal."""
    return spark.createDataFrame([(*r, "Delivered") for r in rows], "order_id long, customer_id long, location_id long, menu_id long, "
                                 "order_date date, subtotal decimal(10,2), delivery_status string")


def test_cube_keeps_null_values_and_subtotals_apart(spark):
    fact = fact_lines(spark, [(1, 1, 1, 1, DAY.date(), Decimal(5)), (1, 1, 1, 2, DAY.date(), Decimal(7)), (2, 1, 2, 1, DAY.date(), None)])
    locations = spark.createDataFrame([(1, "Dhaka", True), (2, None, True)], "location_id long, state string, is_current boolean")
    menus = spark.createDataFrame([(1, "Soup", True), (1, "Old", False), (2, None, True)], "menu_id long, category string, is_current boolean")
    rows = {(r.all_years, r.all_states, r.all_categories, r.state, r.category): (r.total_revenue, r.total_orders, r.line_count)
            for r in insights.revenue_cube(fact, locations, menus).collect()}
    assert rows[True, True, True, None, None] == (12, 2, 3)
    assert rows[True, True, False, None, None] == (7, 1, 1)  # the category NULL
    assert rows[True, True, False, None, "Soup"] == (5, 2, 2)
    assert rows[True, False, True, None, None] == (None, 1, 1)  # the state NULL
    assert rows[True, False, True, "Dhaka", None] == (12, 1, 2)
    assert len(rows) == 2 * (1 + 2 + 2 + 3)


def test_cohorts_start_with_all_their_customers(spark):
    month = lambda m: dt.date(2024, m, 15)
    fact = fact_lines(spark, [(1, 1, 1, 1, month(1), Decimal(1)), (2, 2, 1, 1, month(1), Decimal(2)), (3, 3, 1, 1, month(1), Decimal(4)),
                              (4, 1, 1, 1, month(4), Decimal(8)), (5, 1, 1, 1, month(4), Decimal(16)), (6, 4, 1, 1, month(4), None)])
    rows = sorted(tuple(r) for r in insights.customer_cohort_retention(fact).collect())
    assert rows == [("2024-01", 0, 3, 3, Decimal("100.00"), Decimal(7)), ("2024-01", 3, 3, 1, Decimal("33.33"), Decimal(24)),
                    ("2024-04", 0, 1, 1, Decimal("100.00"), None)]


def test_missing_partners_are_judged_only_behind_a_row(spark):
    frame = lambda columns, *rows: spark.createDataFrame(list(rows), table_schema(columns))
    times = "modified_dt timestamp_ntz, _copy_data_ts timestamp_ntz"
    curated = {
        "orders": frame("order_id long, customer_id_fk long, restaurant_id_fk long, order_date timestamp_ntz", (1, 1, 1, DAY), (2, None, 9, DAY), (3, 2, 2, DAY)),
        "order_item": frame(f"order_item_id long, order_id_fk long, menu_id_fk long, quantity decimal(10,2), price decimal(10,2), subtotal decimal(10,2), {times}",
                            *((n, n, menu, None, None, Decimal(n), DAY, DAY) for n, menu in ((1, 1), (2, 1), (3, 9), (4, 1)))),
        "delivery": frame("delivery_id long, order_id_fk long, delivery_agent_id_fk long, delivery_status string, estimated_time string, "
                          "modified_date timestamp_ntz, _copy_data_ts timestamp_ntz", (1, 1, 1, "Delivered", None, DAY, DAY), (3, 3, 9, None, None, DAY, DAY)),
    }
    dims = {
        "customer": frame("customer_id long, is_current boolean", (1, True), (2, True)),
        "customer_address": frame("address_id long, customer_id_fk long, primary_flag string, is_current boolean", (1, 1, "Yes", True)),
        "restaurant": frame("restaurant_id long, location_id_fk long, is_current boolean", (1, 1, True), (2, None, True)),
        "location": frame("location_id long, is_current boolean", (1, True)),
        "menu": frame("menu_id long, is_current boolean", (1, True)),
        "delivery_agent": frame("delivery_agent_id long, is_current boolean", (1, True), (9, False)),
    }
    rows = {r.order_id: r.missing_partners for r in missing_lines(resolved_lines(curated, dims)).collect()}
    assert rows == {2: ["delivery", "customer", "restaurant"], 3: ["customer_address", "location", "menu", "delivery_agent"], 4: ["order"]}


def test_catalog_reads_the_stored_files(spark, tmp_path):
    schema, path = WAREHOUSE_TABLES["history_customer"], str(tmp_path / "table")
    row = dict.fromkeys(schema.names) | {"customer_id": 1, "email": "", "eff_start_date": DAY}
    rows = spark.createDataFrame([tuple(row.values())], schema)
    conform(rows, schema, "history_customer").write.parquet(path)
    found = {r.column_name: r for r in catalog.catalog(spark, {"history_customer": (path, None)}, WAREHOUSE_TABLES).collect()}
    assert [found["email"].tag, found["mobile"].tag, found["name"].tag] == ["EMAIL", "PII", None]
    assert [found["email"].null_count, found["mobile"].null_count, found["email"].row_count] == [0, 1, 1]
    assert (found["customer_id"].data_type, found["customer_id"].position) == ("long", 2)
    changed = str(tmp_path / "changed")
    rows.withColumn("email", F.lit(5)).write.parquet(changed)
    with pytest.raises(ValueError, match="email"):
        catalog.catalog(spark, {"history_customer": (changed, None)}, WAREHOUSE_TABLES)
