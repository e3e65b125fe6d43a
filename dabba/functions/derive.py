"""Derived attributes of locations and calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Division name -> state code; any other state (NULL included) has no code.
STATE_CODES = {
    "Dhaka": "DH",
    "Chattogram": "CTG",
    "Sylhet": "SYL",
    "Khulna": "KHU",
    "Rajshahi": "RAJ",
}

# City tiers: these cities are Tier-1 and Tier-2; every other city is Tier-3.
TIER_1_CITIES = ("Dhaka", "Chattogram")
TIER_2_CITIES = ("Khulna", "Rajshahi", "Sylhet")

# The capital: a location whose state and city are both this name.
CAPITAL = "Dhaka"

# Day names that make a weekend.
WEEKEND_DAYS = ("Saturday", "Sunday")


def state_code(state: Column) -> Column:
    """Exact state name to its code, else NULL."""
    expr = None
    for name, code in STATE_CODES.items():
        expr = (F.when(state == name, F.lit(code)) if expr is None
                else expr.when(state == name, F.lit(code)))
    return expr


def capital_city_flag(state: Column, city: Column) -> Column:
    """True when state and city are both exactly the capital, else false (NULL too)."""
    return F.when((state == CAPITAL) & (city == CAPITAL), F.lit(True)).otherwise(F.lit(False))


def city_tier(city: Column) -> Column:
    """Tier-1, Tier-2 or, for any other city and NULL, Tier-3."""
    return (F.when(city.isin(*TIER_1_CITIES), F.lit("Tier-1"))
            .when(city.isin(*TIER_2_CITIES), F.lit("Tier-2"))
            .otherwise(F.lit("Tier-3")))


def day_name(d: Column) -> Column:
    """Full English weekday name of a date (Monday ... Sunday)."""
    return F.date_format(d, "EEEE")


def iso_day_of_week(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def day_type(d: Column) -> Column:
    """Weekend for Saturday and Sunday, else Weekday."""
    return F.when(day_name(d).isin(*WEEKEND_DAYS), F.lit("Weekend")).otherwise(F.lit("Weekday"))
