"""Dimension KPIs over the type-2 history tables.

Each KPI reads either the current versions, the closed versions or all
versions of one history table.  Group values are compared exactly as stored
(NULL forms its own group).  Averages and percentages are decimal arithmetic
rounded half up to 2 places; no value passes through a double.

Notes on meaning, kept as the dashboards define them: "changes" counts every
version of a key, the first included; "initial" and "latest" values are the
smallest and largest over a key's versions, so a fall counts as growth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.operators.history import closed_versions, current_versions
from dabba.plans.revenue import top_k

# Primary-flag values that count as a primary address.
PRIMARY_FLAGS = ("Y", "Yes")


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def group_count(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per value of ``key`` as ``name``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def share_of_total(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per value of ``key`` and their percentage of all rows.

    The total is a window over the grouped rows (one per value), never over
    the input rows.
    """
    counts = group_count(df, key, name)
    total = F.sum(name).over(Window.partitionBy())
    pct = F.round(_dec(F.col(name)) * 100 / _dec(total), 2).cast("decimal(10,2)")
    return counts.select(key, name, pct.alias("percentage"))


def average_versions(df: DataFrame, key: str, name: str) -> DataFrame:
    """Mean number of versions per value of ``key``; NULL when empty."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.round(F.avg(_dec(F.col("_n"))), 2).cast("decimal(10,2)").alias(name))


def rounded_avg(c: Column, type_: str) -> Column:
    """Average rounded half up to 2 places as ``type_``."""
    return F.round(F.avg(c), 2).cast(type_)


def lifecycle_days(df: DataFrame, key: str) -> DataFrame:
    """Mean days (midnights crossed) a closed version stayed active, per key."""
    days = F.datediff(F.to_date("eff_end_date"), F.to_date("eff_start_date"))
    return (closed_versions(df).groupBy(key)
            .agg(rounded_avg(_dec(days), "decimal(14,2)").alias("avg_days_active")))


def range_growth(df: DataFrame, key: str, value: str, names: tuple[str, str, str], k: int = 10) -> DataFrame:
    """Smallest and largest ``value`` per key and their difference; top ``k``."""
    low, high, growth = names
    per_key = df.groupBy(key).agg(F.min(value).alias(low), F.max(value).alias(high))
    ranked = per_key.withColumn(growth, F.col(high) - F.col(low))
    return top_k(ranked, growth, key, k)


# Locations ----------------------------------------------------------------

def location_active_counts(dim: DataFrame) -> DataFrame:
    """Current locations per active flag."""
    return group_count(current_versions(dim), "active_flag", "location_count")


def location_territory_counts(dim: DataFrame) -> DataFrame:
    """Current locations per union-territory flag."""
    return group_count(current_versions(dim), "is_union_territory", "location_count")


def location_capital_count(dim: DataFrame) -> DataFrame:
    """Current capital-city locations (0 if none)."""
    return current_versions(dim).agg(
        F.count(F.when(F.col("capital_city_flag"), F.lit(1))).alias("capital_city_locations"))


def location_tier_share(dim: DataFrame) -> DataFrame:
    """Current locations per city tier and their share."""
    return share_of_total(current_versions(dim), "city_tier", "location_count")


def location_versions(dim: DataFrame) -> DataFrame:
    """Versions per location, the first included."""
    return group_count(dim, "location_id", "total_versions")


def location_avg_versions(dim: DataFrame) -> DataFrame:
    """Mean versions per location."""
    return average_versions(dim, "location_id", "avg_changes_per_location")


# Customer addresses -------------------------------------------------------

def address_current_mix(dim: DataFrame) -> DataFrame:
    """Address versions per current flag."""
    return group_count(dim, "is_current", "address_count")


def address_primary_coverage(dim: DataFrame) -> DataFrame:
    """Percentage of customers (any version) with a current primary address."""
    primary = F.col("is_current") & F.col("primary_flag").isin(*PRIMARY_FLAGS)
    covered = F.count_distinct(F.when(primary, F.col("customer_id_fk")))
    customers = F.count_distinct("customer_id_fk")
    pct = F.round(_dec(covered) * 100 / F.nullif(_dec(customers), F.lit(0)), 2)
    return dim.agg(pct.cast("decimal(10,2)").alias("primary_address_coverage_pct"))


def address_type_share(dim: DataFrame) -> DataFrame:
    """Current addresses per type and their share."""
    return share_of_total(current_versions(dim), "address_type", "address_count")


def address_versions(dim: DataFrame) -> DataFrame:
    """Address versions per customer (over all of its addresses)."""
    return group_count(dim, "customer_id_fk", "total_address_versions")


def address_avg_versions(dim: DataFrame) -> DataFrame:
    """Mean address versions per customer."""
    return average_versions(dim, "customer_id_fk", "avg_address_changes_per_customer")


def address_geo_coverage(dim: DataFrame) -> DataFrame:
    """Distinct non-NULL cities and states among current addresses."""
    return current_versions(dim).agg(
        F.count_distinct("city").alias("unique_cities"),
        F.count_distinct("state").alias("unique_states"),
    )


# Menus --------------------------------------------------------------------

def menu_availability(dim: DataFrame) -> DataFrame:
    """Current menu items per availability."""
    return group_count(current_versions(dim), "availability", "item_count")


def menu_category_price(dim: DataFrame) -> DataFrame:
    """Mean current price per category."""
    return current_versions(dim).groupBy("category").agg(
        rounded_avg(F.col("price"), "decimal(14,2)").alias("avg_price"))


def menu_versions(dim: DataFrame) -> DataFrame:
    """Versions per menu item."""
    return group_count(dim, "menu_id", "total_versions")


def menu_avg_versions(dim: DataFrame) -> DataFrame:
    """Mean versions per menu item."""
    return average_versions(dim, "menu_id", "avg_changes_per_item")


def menu_lifecycle_days(dim: DataFrame) -> DataFrame:
    """Mean days a closed menu version stayed active, per item."""
    return lifecycle_days(dim, "menu_id")


def menu_current_mix(dim: DataFrame) -> DataFrame:
    """Menu versions per current flag."""
    return group_count(dim, "is_current", "item_count")


def menu_price_growth(dim: DataFrame) -> DataFrame:
    """The ten items with the widest price range across versions."""
    return range_growth(dim, "menu_id", "price", ("initial_price", "latest_price", "price_growth"))


# Delivery agents ----------------------------------------------------------

def agent_status_counts(dim: DataFrame) -> DataFrame:
    """Current agents per status."""
    return group_count(current_versions(dim), "status", "agent_count")


def agent_vehicle_rating(dim: DataFrame) -> DataFrame:
    """Mean current rating per vehicle type."""
    return current_versions(dim).groupBy("vehicle_type").agg(
        rounded_avg(F.col("rating"), "decimal(8,2)").alias("avg_rating"))


def agent_gender_share(dim: DataFrame) -> DataFrame:
    """Current agents per gender and their share."""
    return share_of_total(current_versions(dim), "gender", "agent_count")


def agent_versions(dim: DataFrame) -> DataFrame:
    """Versions per agent."""
    return group_count(dim, "delivery_agent_id", "total_versions")


def agent_avg_versions(dim: DataFrame) -> DataFrame:
    """Mean versions per agent."""
    return average_versions(dim, "delivery_agent_id", "avg_changes_per_agent")


def agent_lifecycle_days(dim: DataFrame) -> DataFrame:
    """Mean days a closed agent version stayed active, per agent."""
    return lifecycle_days(dim, "delivery_agent_id")


def agent_rating_growth(dim: DataFrame) -> DataFrame:
    """The ten agents with the widest rating range across versions."""
    return range_growth(dim, "delivery_agent_id", "rating",
                        ("initial_rating", "latest_rating", "rating_growth"))


#: Every KPI by name, with the dimension feed it reads.
KPIS = {
    "location_active_counts": ("location", location_active_counts),
    "location_territory_counts": ("location", location_territory_counts),
    "location_capital_count": ("location", location_capital_count),
    "location_tier_share": ("location", location_tier_share),
    "location_versions": ("location", location_versions),
    "location_avg_versions": ("location", location_avg_versions),
    "address_current_mix": ("customer_address", address_current_mix),
    "address_primary_coverage": ("customer_address", address_primary_coverage),
    "address_type_share": ("customer_address", address_type_share),
    "address_versions": ("customer_address", address_versions),
    "address_avg_versions": ("customer_address", address_avg_versions),
    "address_geo_coverage": ("customer_address", address_geo_coverage),
    "menu_availability": ("menu", menu_availability),
    "menu_category_price": ("menu", menu_category_price),
    "menu_versions": ("menu", menu_versions),
    "menu_avg_versions": ("menu", menu_avg_versions),
    "menu_lifecycle_days": ("menu", menu_lifecycle_days),
    "menu_current_mix": ("menu", menu_current_mix),
    "menu_price_growth": ("menu", menu_price_growth),
    "agent_status_counts": ("delivery_agent", agent_status_counts),
    "agent_vehicle_rating": ("delivery_agent", agent_vehicle_rating),
    "agent_gender_share": ("delivery_agent", agent_gender_share),
    "agent_versions": ("delivery_agent", agent_versions),
    "agent_avg_versions": ("delivery_agent", agent_avg_versions),
    "agent_lifecycle_days": ("delivery_agent", agent_lifecycle_days),
    "agent_rating_growth": ("delivery_agent", agent_rating_growth),
}
