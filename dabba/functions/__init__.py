"""Column expressions shared by the warehouse jobs."""

from dabba.functions.derive import (
    capital_city_flag,
    city_tier,
    day_name,
    day_type,
    iso_day_of_week,
    state_code,
)
from dabba.functions.keys import date_key, version_key, with_dense_ids, with_unique_ids
from dabba.functions.parsing import (
    lenient_date,
    lenient_decimal,
    lenient_long,
    lenient_timestamp,
    parse_boolean,
    strict,
)

__all__ = [
    "capital_city_flag",
    "city_tier",
    "date_key",
    "day_name",
    "day_type",
    "iso_day_of_week",
    "lenient_date",
    "lenient_decimal",
    "lenient_long",
    "lenient_timestamp",
    "parse_boolean",
    "state_code",
    "strict",
    "version_key",
    "with_dense_ids",
    "with_unique_ids",
]
