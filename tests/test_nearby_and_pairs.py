"""Delivery coverage, items bought together and typing losses on made-up rows with known answers."""

from __future__ import annotations

import math
import random

from dabba.operators.nearby import sites_nearby
from dabba.plans import insights
from dabba.sources.feeds import FEEDS


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    share = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(share)))


def test_nearby_sites_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    town = lambda: (23 + draw.random() / 10, 90 + draw.random() / 10)
    globe = lambda: (draw.uniform(-90, 90), draw.uniform(-180, 180))
    sites = [globe() for _ in range(40)] + [town() for _ in range(40)] + [(0.0, 179.99), (90.0, 10.0)]
    sites = [(*place, n) for n, place in enumerate(sites + sites[-3:])]
    places = [globe() for _ in range(60)] + [town() for _ in range(30)] + [(0.0, -179.99), (89.99, -170.0), (None, 1.0), (91.0, 1.0)]
    rows = sites_nearby(spark.createDataFrame(places, "lat double, lon double"),
                        spark.createDataFrame([*sites, (None, 3.0, -1), (95.0, 3.0, -2)], "lat double, lon double, site_id long"), 5.0).collect()
    assert len(rows) == len(places)
    for row in rows:
        if row.lat is None or row.lat > 90:
            assert (row.in_range, row.nearest_id, row.nearest_km) == (None, None, None)
            continue
        all_pairs = sorted((km(row.lat, row.lon, lat, lon), n) for lat, lon, n in sites)
        assert (row.in_range, row.nearest_id) == (sum(d <= 5 for d, _ in all_pairs), all_pairs[0][1])
        assert abs(row.nearest_km - all_pairs[0][0]) < 1e-6


def test_coverage_reads_coordinates_and_active_flags(spark):
    texts = ["23.7,90.4", " 23.7 , 90.4 ", "23.7;90.4", "23.7,90.4,1", "north,90", "", None, "95,90.4"]
    addresses = spark.createDataFrame([(n, 7, text) for n, text in enumerate(texts)], "address_id long, customer_id_fk long, coordinates string")
    restaurants = lambda rows: spark.createDataFrame(rows, "restaurant_id long, active_flag string, latitude double, longitude double")
    open_ones = restaurants([(1, "No", 23.7, 90.4), (2, " yes ", 23.71, 90.4), (3, "YES", 25.0, 90.4), (4, "Yes", None, 90.4), (5, None, 23.7, 90.4)])
    found = {r.address_id: (r.restaurants_in_range, r.nearest_restaurant_id) for r in insights.delivery_coverage(addresses, open_ones).collect()}
    assert found == {n: (1, 2) if n < 2 else (None, None) for n in range(8)}
    none = {r.address_id: (r.restaurants_in_range, r.nearest_restaurant_id) for r in insights.delivery_coverage(addresses, restaurants([])).collect()}
    assert none == {n: (0, None) if n < 2 else (None, None) for n in range(8)}


def test_items_bought_together(spark):
    baskets = {1: [1, 2, 2, 3], 2: [1, 2], 3: [2, 1], 4: [3], 5: [4, None]}
    fact = spark.createDataFrame([(order, item) for order, items in baskets.items() for item in items], "order_id long, menu_id long")
    menus = spark.createDataFrame([(1, "rice"), (2, "dal"), (3, "tea")], "menu_id long, item_name string")
    rows = {(r.menu_id_a, r.menu_id_b): r for r in insights.menu_items_bought_together(fact, menus).collect()}
    assert {pair: (r.orders_together, r.orders_a, r.orders_b, round(r.lift, 4)) for pair, r in rows.items()} == {
        (1, 2): (3, 3, 3, 1.6667), (1, 3): (1, 3, 2, 0.8333), (2, 3): (1, 3, 2, 0.8333)}
    assert (rows[1, 3].item_name_a, rows[1, 3].item_name_b) == ("rice", "tea")


def test_typing_losses(spark):
    spec = FEEDS["delivery_agent"]
    schema = ", ".join(f"{name} string" for name in spec.raw_fields)
    made = lambda **texts: tuple(texts.get(name) for name in spec.raw_fields)
    # Ratings made up for the test: two texts are lost twice each, one number is too large, one is merely rounded.
    ratings = ["4.5", " 4.56789 ", "N/A", "N/A", "", "", "n/a", "99999999", None]
    rows = spark.createDataFrame([made(rating=text, delivery_agent_id="1") for text in ratings], schema)
    found = {r.column_name: tuple(r)[2:] for r in insights.typing_loss_report({"delivery_agent": rows}).collect()}
    assert found["rating"] == (8, 6, 4, "")
    assert found["delivery_agent_id"] == (9, 0, 0, None)
    empty = insights.typing_loss_report({"delivery_agent": rows.limit(0)}).collect()
    assert {r.column_name: tuple(r)[2:] for r in empty} == dict.fromkeys(found, (0, 0, 0, None))
