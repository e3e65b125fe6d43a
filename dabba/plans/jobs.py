"""Warehouse jobs over a folder of raw feed tables.

Each job takes a session and the folder holding the nine raw tables
(``raw_location.parquet`` ... ``raw_delivery.parquet``) and returns a
DataFrame.  Jobs that report on the star read stored tables, built once per
input; a job on one curated table or one dimension builds only that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions.parsing import lenient_long
from dabba.operators import curate as curation
from dabba.operators import governance
from dabba.operators import history as hist
from dabba.operators.calendar import calendar
from dabba.operators.change_feed import change_feed
from dabba.operators.fact import missing_lines, resolved_lines
from dabba.plans import catalog, dashboard, incremental, insights, kpis, operations, reports, revenue, warehouse
from dabba.plans.star import (
    DEFAULT_AS_OF,
    materialize_curated,
    materialize_history,
    materialize_star,
    star_folder,
    stored_paths,
    stored_table,
)
from dabba.session import apply_required_conf, checkpoint_root, scratch_path
from dabba.sources.feeds import FEEDS, feed
from dabba.sources.raw import read_raw
from dabba.sources.schemas import WAREHOUSE_TABLES
from dabba.sources.staged import export_csv, read_export


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_required_conf(spark)
    return read_raw(spark, folder, feed(name))


def curated(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The curated table of feed ``name`` after all of its load batches."""
    spec = feed(name)
    return curation.curate(_raw(spark, folder, name), spec)


def history_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The type-2 history of dimension feed ``name``."""
    spec = feed(name)
    return hist.history(_raw(spark, folder, name), spec).select(*spec.history_columns)


# Curation -----------------------------------------------------------------

def curate_location(spark: SparkSession, folder: str) -> DataFrame:
    """Curated locations: typed, derived attributes, updated only on real change."""
    return curated(spark, folder, "location")


def curate_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Curated restaurants: leniently typed, a match overwrites every column."""
    return curated(spark, folder, "restaurant")


def curate_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Curated customers: leniently typed, a match overwrites every column."""
    return curated(spark, folder, "customer")


def curate_customer_address(spark: SparkSession, folder: str) -> DataFrame:
    """Curated addresses: an address keeps its first customer."""
    return curated(spark, folder, "customer_address")


def curate_menu(spark: SparkSession, folder: str) -> DataFrame:
    """Curated menus: text cleaned, availability parsed, every column overwritten."""
    return curated(spark, folder, "menu")


def curate_delivery_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Curated delivery agents: an agent keeps its first name."""
    return curated(spark, folder, "delivery_agent")


def curate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Curated orders: updates amount, status, payment method and modified time only."""
    return curated(spark, folder, "orders")


def curate_order_item(spark: SparkSession, folder: str) -> DataFrame:
    """Curated order lines keyed on item, order and menu."""
    return curated(spark, folder, "order_item")


def curate_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Curated deliveries keyed on delivery, order and agent (a reassignment adds a row)."""
    return curated(spark, folder, "delivery")


def curation_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the leniently keyed feeds whose key does not parse."""
    out = None
    for name in ("restaurant", "customer", "menu", "delivery_agent", "orders", "order_item"):
        part = curation.rejects(_raw(spark, folder, name), FEEDS[name])
        out = part if out is None else out.unionByName(part)
    return out


def initial_load_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw restaurants bulk-loaded without key matching."""
    return curation.initial_load(_raw(spark, folder, "restaurant"), FEEDS["restaurant"])


# History ------------------------------------------------------------------

def history_location(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of restaurant locations."""
    return history_of(spark, folder, "location")


def history_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of restaurants."""
    return history_of(spark, folder, "restaurant")


def history_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of customers."""
    return history_of(spark, folder, "customer")


def history_customer_address(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of customer addresses."""
    return history_of(spark, folder, "customer_address")


def history_menu(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of menu items."""
    return history_of(spark, folder, "menu")


def history_delivery_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of delivery agents."""
    return history_of(spark, folder, "delivery_agent")


# Calendar and fact --------------------------------------------------------

def calendar_dim(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One calendar row per day from the earliest curated order date to ``as_of``."""
    return calendar(curated(spark, folder, "orders"), as_of)


def order_item_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The order-item fact built from the curated feeds and current dimension versions."""
    return materialize_star(spark, folder).fact


# Revenue views ------------------------------------------------------------

def _view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_required_conf(spark)
    star = materialize_star(spark, folder)
    return revenue.view(name, star.fact, star.dims["restaurant"])


def revenue_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly delivered revenue with growth against the previous year."""
    return _view(spark, folder, "revenue_yearly")


def revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly delivered revenue with growth within the year."""
    return _view(spark, folder, "revenue_monthly")


def revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily delivered revenue measures."""
    return _view(spark, folder, "revenue_daily")


def revenue_by_day_name(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue by year, month and weekday name."""
    return _view(spark, folder, "revenue_by_day_name")


def revenue_monthly_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly delivered revenue per restaurant name."""
    return _view(spark, folder, "revenue_monthly_by_restaurant")


def revenue_weekday_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue split into weekday and weekend."""
    return _view(spark, folder, "revenue_weekday_weekend")


def revenue_top_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """The five restaurant names with the highest delivered revenue."""
    return _view(spark, folder, "revenue_top_restaurants")


# Dashboard ----------------------------------------------------------------

#: Parameters the dashboard opens with.
DASHBOARD_YEAR = 2024
DASHBOARD_MONTH = 6


def all_years_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline: revenue and orders over all years and the largest line value."""
    return dashboard.all_years_summary(revenue_yearly(spark, folder))


def available_years(spark: SparkSession, folder: str) -> DataFrame:
    """Years with delivered revenue; the last is the default."""
    return dashboard.available_years(revenue_yearly(spark, folder))


def year_scorecard(spark: SparkSession, folder: str, year: int | None = DASHBOARD_YEAR) -> DataFrame:
    """One year's revenue, growth and averages with a display label."""
    return dashboard.year_scorecard(revenue_yearly(spark, folder), year)


def monthly_trend(spark: SparkSession, folder: str, year: int = DASHBOARD_YEAR) -> DataFrame:
    """A year's monthly revenue labelled by month name."""
    fact = revenue.months_between(materialize_star(spark, folder).fact, (year, 1), (year, 12))
    return dashboard.monthly_trend(revenue.revenue_monthly(fact), year)


def top_restaurants_for_month(spark: SparkSession, folder: str, year: int = DASHBOARD_YEAR,
                              month: int = DASHBOARD_MONTH) -> DataFrame:
    """The ten restaurant names with the highest revenue in one month."""
    star = materialize_star(spark, folder)
    fact = revenue.months_between(star.fact, (year, month), (year, month))
    return dashboard.top_restaurants_for_month(
        revenue.revenue_monthly_by_restaurant(fact, star.dims["restaurant"]), year, month)


# Dimension KPIs -----------------------------------------------------------

def _kpi(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_required_conf(spark)
    dim_name, fn = kpis.KPIS[name]
    return fn(materialize_history(spark, folder, dim_name))


def location_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current locations per active flag."""
    return _kpi(spark, folder, "location_active_counts")


def location_territory_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current locations per union-territory flag."""
    return _kpi(spark, folder, "location_territory_counts")


def location_capital_count(spark: SparkSession, folder: str) -> DataFrame:
    """Current capital-city locations."""
    return _kpi(spark, folder, "location_capital_count")


def location_tier_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current locations per city tier."""
    return _kpi(spark, folder, "location_tier_share")


def location_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions per location."""
    return _kpi(spark, folder, "location_versions")


def location_avg_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Mean versions per location."""
    return _kpi(spark, folder, "location_avg_versions")


def address_current_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Address versions per current flag."""
    return _kpi(spark, folder, "address_current_mix")


def address_primary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of customers with a current primary address."""
    return _kpi(spark, folder, "address_primary_coverage")


def address_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current addresses per type."""
    return _kpi(spark, folder, "address_type_share")


def address_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Address versions per customer."""
    return _kpi(spark, folder, "address_versions")


def address_avg_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Mean address versions per customer."""
    return _kpi(spark, folder, "address_avg_versions")


def address_geo_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cities and states among current addresses."""
    return _kpi(spark, folder, "address_geo_coverage")


def menu_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Current menu items per availability."""
    return _kpi(spark, folder, "menu_availability")


def menu_category_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean current menu price per category."""
    return _kpi(spark, folder, "menu_category_price")


def menu_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions per menu item."""
    return _kpi(spark, folder, "menu_versions")


def menu_avg_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Mean versions per menu item."""
    return _kpi(spark, folder, "menu_avg_versions")


def menu_lifecycle_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days a closed menu version stayed active, per item."""
    return _kpi(spark, folder, "menu_lifecycle_days")


def menu_current_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Menu versions per current flag."""
    return _kpi(spark, folder, "menu_current_mix")


def menu_price_growth(spark: SparkSession, folder: str) -> DataFrame:
    """The ten menu items with the widest price range."""
    return _kpi(spark, folder, "menu_price_growth")


def agent_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current agents per status."""
    return _kpi(spark, folder, "agent_status_counts")


def agent_vehicle_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean current rating per vehicle type."""
    return _kpi(spark, folder, "agent_vehicle_rating")


def agent_gender_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current agents per gender."""
    return _kpi(spark, folder, "agent_gender_share")


def agent_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions per agent."""
    return _kpi(spark, folder, "agent_versions")


def agent_avg_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Mean versions per agent."""
    return _kpi(spark, folder, "agent_avg_versions")


def agent_lifecycle_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days a closed agent version stayed active, per agent."""
    return _kpi(spark, folder, "agent_lifecycle_days")


def agent_rating_growth(spark: SparkSession, folder: str) -> DataFrame:
    """The ten agents with the widest rating range."""
    return _kpi(spark, folder, "agent_rating_growth")


# Governance ---------------------------------------------------------------

def mask_customer_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Curated customers with PII and email columns masked; tags kept as metadata."""
    spec = FEEDS["customer"]
    customers = materialize_curated(spark, folder, "customer").select(*spec.curated_columns)
    return governance.mask_columns(governance.tag_columns(customers, spec.tags))


def mask_restaurant_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Current restaurants with the sensitive phone masked and the price left as is."""
    spec = FEEDS["restaurant"]
    current = hist.current_versions(materialize_history(spark, folder, "restaurant")).select(
        "restaurant_id", "name", "restaurant_phone", "pricing_for_two")
    return governance.mask_columns(governance.tag_columns(current, spec.tags))


def agent_phone_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers shared by more than one current delivery agent."""
    current = hist.current_versions(materialize_history(spark, folder, "delivery_agent"))
    return governance.shared_values(current, "phone", "delivery_agent_id")


#: Required columns of curated tables.
REQUIRED_COLUMNS = {
    "menu": ["menu_id", "item_name", "description", "price"],
    "delivery": ["delivery_id", "order_id_fk", "delivery_agent_id_fk"],
    "location": ["location_id", "city", "state", "zip_code", "active_flag", "created_ts"],
}

#: Declared widths (characters) of curated text columns.
DECLARED_WIDTHS = {
    "restaurant": {"name": 100, "restaurant_phone": 15, "operating_hours": 100, "active_flag": 10,
                   "open_status": 10, "locality": 100},
    "location": {"city": 100, "state": 100, "state_code": 3, "zip_code": 10, "active_flag": 10,
                 "city_tier": 6},
}


def required_field_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of required columns in curated menu, delivery and location."""
    parts = [governance.null_counts(materialize_curated(spark, folder, t), t, cols) for t, cols in REQUIRED_COLUMNS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def string_width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values longer than declared widths in curated restaurants and locations."""
    parts = [governance.width_violations(materialize_curated(spark, folder, t), t, w) for t, w in DECLARED_WIDTHS.items()]
    return parts[0].unionByName(parts[1])


#: Fact references: fact column, dimension (or calendar), its key.
FACT_REFERENCES = (
    ("customer", "customer_id", "customer", "customer_id"),
    ("customer_address", "customer_address_id", "customer_address", "address_id"),
    ("restaurant", "restaurant_id", "restaurant", "restaurant_id"),
    ("location", "location_id", "location", "location_id"),
    ("menu", "menu_id", "menu", "menu_id"),
    ("delivery_agent", "delivery_agent_id", "delivery_agent", "delivery_agent_id"),
    ("date", "order_date", None, "calendar_date"),
)


def fact_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Fact references without a dimension row (any version) or calendar day."""
    star = materialize_star(spark, folder)
    out = None
    for name, column, dim, key in FACT_REFERENCES:
        target = star.calendar if dim is None else star.dims[dim]
        part = governance.orphan_count(star.fact, column, target, key, name)
        out = part if out is None else out.unionByName(part)
    return out


# Reports and change feeds -------------------------------------------------

#: Parameters of the load reports.
LOAD_HISTORY_SINCE = "2024-12-01 00:00:00"
CONSUMED_CURSOR = "2024-12-31 00:00:00"


def load_history_report(spark: SparkSession, folder: str, since: str = LOAD_HISTORY_SINCE) -> DataFrame:
    """Loads into the raw orders table since ``since``."""
    return reports.load_history(_raw(spark, folder, "orders"), since)


def pending_raw_changes(spark: SparkSession, folder: str, cursor: str = CONSUMED_CURSOR) -> DataFrame:
    """Raw delivery rows loaded after ``cursor``; the cursor does not move."""
    return reports.pending_rows(_raw(spark, folder, "delivery"), cursor)


def raw_feed_row_counts(spark: SparkSession, folder: str, cursor: str = CONSUMED_CURSOR) -> DataFrame:
    """Rows, pending rows and files of every raw feed."""
    out = None
    for name, spec in FEEDS.items():
        part = reports.feed_row_counts(_raw(spark, folder, name), spec.raw_table, cursor)
        out = part if out is None else out.unionByName(part)
    return out


def menu_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Net changes of curated menus made by the latest load batch."""
    spec = FEEDS["menu"]
    raw = _raw(spark, folder, "menu")
    last = raw.agg(F.max("_copy_data_ts").alias("_last"))
    earlier = raw.join(F.broadcast(last), F.col("_copy_data_ts") < F.col("_last"), "left_semi")
    # Only keys of the last batch can change; both states are limited to them.
    touched = (raw.join(F.broadcast(last), F.col("_copy_data_ts") == F.col("_last"), "left_semi")
               .select(lenient_long("menu_id").alias("menu_id")).distinct())
    before = curation.curate(earlier, spec).join(touched, "menu_id", "left_semi")
    after = curation.curate(raw, spec).join(touched, "menu_id", "left_semi")
    return change_feed(before, after, spec.keys, spec.tracked)


def warehouse_batch_run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the whole warehouse and return the published yearly revenue view.

    Tables go under ``target``, by default a ``warehouse`` folder in the
    session's shared checkpoint folder.
    """
    apply_required_conf(spark)
    where = target or f"{checkpoint_root(spark)}/warehouse"
    _, views = warehouse.run_warehouse(spark, folder, where)
    return views["revenue_yearly"].orderBy("year")


def agent_delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery agent and month, orders by the outcome of their final delivery."""
    apply_required_conf(spark)
    return operations.agent_delivery_outcomes(materialize_curated(spark, folder, "delivery"))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month, curated orders by status and their share of the month."""
    apply_required_conf(spark)
    return operations.order_status_funnel(materialize_curated(spark, folder, "orders"))


def incremental_warehouse_run(spark: SparkSession, folder: str, first_until: str = "2024-12-01 00:00:00") -> DataFrame:
    """Merge the loads up to a time into new stored tables, then the later ones; report what the second run changed."""
    store = incremental.open_warehouse(spark, scratch_path(spark, "incremental"))
    raw = {name: read_raw(spark, folder, spec) for name, spec in FEEDS.items()}
    early = {name: rows.where(F.col("_copy_data_ts") <= F.lit(first_until).cast("timestamp_ntz")) for name, rows in raw.items()}
    before = incremental.merge_loads(store, early)
    return incremental.table_changes(store, before, incremental.merge_loads(store, raw))


def fact_missing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Curated order lines that never reached the fact, and what each lacks."""
    star = materialize_star(spark, folder)
    return missing_lines(resolved_lines(star.curated, star.dims))


def menu_price_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """The price charged on each fact line next to the menu price when the order was placed."""
    star = materialize_star(spark, folder)
    return insights.menu_price_at_sale(star.fact, star.curated["orders"], star.dims["menu"])


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue by year, state and menu category, with all subtotals."""
    star = materialize_star(spark, folder)
    return insights.revenue_cube(star.fact, star.dims["location"], star.dims["menu"])


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of customers, and how many order again in each later month."""
    return insights.customer_cohort_retention(materialize_star(spark, folder).fact)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late, early and undated rows per raw feed and load day."""
    return insights.late_arrival_report({name: _raw(spark, folder, name) for name in FEEDS})


def typing_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of each raw column that cannot be read as the curated type."""
    return insights.typing_loss_report({name: _raw(spark, folder, name) for name in FEEDS})


def delivery_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Active restaurants within 5 km of every customer address, and the nearest one."""
    apply_required_conf(spark)
    return insights.delivery_coverage(*(materialize_curated(spark, folder, name) for name in ("customer_address", "restaurant")))


def menu_items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of menu items ordered together, with their lift over chance."""
    star = materialize_star(spark, folder)
    return insights.menu_items_bought_together(star.fact, star.curated["menu"])


def delivery_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery assignment with its order and delay, stored next to the other tables."""
    apply_required_conf(spark)
    deliveries, orders = (materialize_curated(spark, folder, name) for name in ("delivery", "orders"))
    return stored_table(spark, f"{star_folder(spark, folder)}/delivery_fact", lambda: insights.delivery_fact(deliveries, orders))


def stored_table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, types, tags and NULL counts of every stored warehouse table, checked against the declared schemas."""
    materialize_star(spark, folder)
    return catalog.catalog(spark, stored_paths(spark, folder), WAREHOUSE_TABLES)


#: Display names of the exported restaurant columns.
RESTAURANT_LABELS = {"restaurant_name": "Restaurant Name", "total_revenue": "Total Revenue", "total_orders": "Total Orders",
                     "avg_revenue_per_order": "Avg Revenue per Order"}


def top_restaurants_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the five restaurants with the highest revenue as ``top5_restaurants.csv``; returns the file's records."""
    top = revenue_top_restaurants(spark, folder).select(*RESTAURANT_LABELS)
    path = export_csv(top, target or scratch_path(spark, "export"), "top5_restaurants.csv", RESTAURANT_LABELS)
    return read_export(spark, path, len(RESTAURANT_LABELS))
