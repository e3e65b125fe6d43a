"""Specifications of the nine raw feeds and their curated and history tables.

A feed is described once, declaratively: its raw text fields in file order,
how each curated column is typed, its business key, how an upsert treats a
matching row, which columns are frozen after the first load, which columns a
type-2 history tracks, and which columns carry governance tags.  The generic
operators in :mod:`dabba.operators` read these specifications; no feed has
code of its own except the derived location attributes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from dabba.functions import derive
from dabba.functions.parsing import (
    lenient_date,
    lenient_decimal,
    lenient_long,
    lenient_timestamp,
    parse_boolean,
    strict,
)

#: Lineage columns every raw and curated row carries.
LINEAGE = ("_stg_file_name", "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts")

# Upsert modes.
OVERWRITE = "overwrite"      # a match overwrites every non-key column
PARTIAL = "partial"          # a match overwrites all but the frozen columns
IF_CHANGED = "if_changed"    # a match updates only when a compared column differs


@dataclass(frozen=True)
class Column_:
    """One curated column: its name, the raw field it comes from and its type.

    ``kind`` is one of ``text``, ``trim``, ``long``, ``decimal(p,s)``,
    ``timestamp``, ``timestamp_ntz``, ``date`` or ``boolean``.
    """

    name: str
    raw: str
    kind: str = "text"
    strict: bool = False

    def expr(self) -> Column:
        text = F.col(self.raw)
        kind = self.kind
        if kind == "text":
            return text
        if kind == "trim":
            return F.trim(text)
        if kind == "long":
            parsed = lenient_long(text)
        elif kind.startswith("decimal("):
            precision, scale = (int(x) for x in kind[len("decimal("):-1].split(","))
            parsed = lenient_decimal(text, precision, scale)
        elif kind == "timestamp":
            parsed = lenient_timestamp(text)
        elif kind == "timestamp_ntz":
            parsed = lenient_timestamp(text, zoneless=True)
        elif kind == "date":
            parsed = lenient_date(text)
        elif kind == "boolean":
            parsed = parse_boolean(text)
        else:
            raise ValueError(f"unknown column kind {kind!r}")
        return strict(parsed, text, self.name) if self.strict else parsed

    @property
    def spark_type(self) -> str:
        return "string" if self.kind in ("text", "trim") else self.kind


@dataclass(frozen=True)
class FeedSpec:
    """Everything the generic jobs need to know about one feed."""

    name: str
    raw_fields: tuple[str, ...]
    columns: tuple[Column_, ...]
    keys: tuple[str, ...]
    modified: str
    mode: str = OVERWRITE
    frozen: tuple[str, ...] = ()
    compared: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()
    history_key: str | None = None
    derived: tuple[tuple[str, str], ...] = ()
    optional_trailing: int = 0
    tags: dict[str, str] = field(default_factory=dict)
    partition_key: str | None = None

    @property
    def range_key(self) -> str:
        """The long id a stored table of this feed is range-partitioned by."""
        return self.partition_key or self.keys[0]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def key_is_strict(self) -> bool:
        return all(c.strict for c in self.columns if c.name in self.keys)

    @property
    def curated_columns(self) -> tuple[str, ...]:
        """Business columns of the curated table, in order (derived included)."""
        base = [c.name for c in self.columns]
        for name, after in self.derived:
            base.insert(base.index(after) + 1, name)
        return tuple(base)

    @property
    def attributes(self) -> tuple[str, ...]:
        """Curated business columns that are not part of the key."""
        return tuple(c for c in self.curated_columns if c not in self.keys)

    @property
    def history_columns(self) -> tuple[str, ...]:
        """Columns of the history table, in order."""
        return (self.history_key, *self.keys, *self.tracked,
                "eff_start_date", "eff_end_date", "is_current")


def _location_derived(df_cols: dict[str, Column]) -> dict[str, Column]:
    state, city = df_cols["state"], df_cols["city"]
    return {
        "state_code": derive.state_code(state),
        "is_union_territory": F.lit(False),
        "capital_city_flag": derive.capital_city_flag(state, city),
        "city_tier": derive.city_tier(city),
    }


#: Derived-column builders by feed name.
DERIVATIONS = {"location": _location_derived}

C = Column_

LOCATION = FeedSpec(
    name="location",
    raw_fields=("location_id", "city", "state", "zip_code", "active_flag",
                "created_date", "modified_date"),
    columns=(
        C("location_id", "location_id", "long", strict=True),
        C("city", "city"),
        C("state", "state"),
        C("zip_code", "zip_code"),
        C("active_flag", "active_flag"),
        C("created_ts", "created_date", "timestamp"),
        C("modified_ts", "modified_date", "timestamp"),
    ),
    derived=(("state_code", "state"), ("is_union_territory", "state_code"),
             ("capital_city_flag", "is_union_territory"), ("city_tier", "capital_city_flag")),
    keys=("location_id",),
    modified="modified_ts",
    mode=IF_CHANGED,
    frozen=("created_ts", "is_union_territory"),
    # The columns whose change makes an update; a resend that only carries
    # the same values leaves the curated row (and its load time) untouched.
    compared=("city", "state", "state_code", "capital_city_flag", "city_tier",
              "zip_code", "active_flag", "modified_ts"),
    tracked=("city", "state", "state_code", "is_union_territory", "capital_city_flag",
             "city_tier", "zip_code", "active_flag"),
    history_key="restaurant_location_hk",
    optional_trailing=1,
)

RESTAURANT = FeedSpec(
    name="restaurant",
    raw_fields=("restaurant_id", "name", "cuisine_type", "pricing_for_two", "restaurant_phone",
                "operating_hours", "location_id_fk", "active_flag", "open_status", "locality",
                "restaurant_address", "latitude", "longitude", "created_dt", "modified_dt"),
    columns=(
        C("restaurant_id", "restaurant_id", "long"),
        C("name", "name"),
        C("cuisine_type", "cuisine_type"),
        C("pricing_for_two", "pricing_for_two", "decimal(10,2)"),
        C("restaurant_phone", "restaurant_phone"),
        C("operating_hours", "operating_hours"),
        C("location_id_fk", "location_id_fk", "long"),
        C("active_flag", "active_flag"),
        C("open_status", "open_status"),
        C("locality", "locality"),
        C("restaurant_address", "restaurant_address"),
        C("latitude", "latitude", "decimal(9,6)"),
        C("longitude", "longitude", "decimal(9,6)"),
        C("created_dt", "created_dt", "timestamp"),
        C("modified_dt", "modified_dt", "timestamp"),
    ),
    keys=("restaurant_id",),
    modified="modified_dt",
    tracked=("name", "cuisine_type", "pricing_for_two", "restaurant_phone", "operating_hours",
             "location_id_fk", "active_flag", "open_status", "locality", "restaurant_address",
             "latitude", "longitude"),
    history_key="restaurant_hk",
    tags={"restaurant_phone": "SENSITIVE", "pricing_for_two": "PRICE"},
)

CUSTOMER = FeedSpec(
    name="customer",
    raw_fields=("customer_id", "name", "mobile", "email", "login_by_using", "gender", "dob",
                "anniversary", "preferences", "created_date", "modified_date"),
    columns=(
        C("customer_id", "customer_id", "long"),
        C("name", "name"),
        C("mobile", "mobile"),
        C("email", "email"),
        C("login_by_using", "login_by_using"),
        C("gender", "gender"),
        C("dob", "dob", "date"),
        C("anniversary", "anniversary", "date"),
        C("preferences", "preferences"),
        C("created_date", "created_date", "timestamp"),
        C("modified_date", "modified_date", "timestamp"),
    ),
    keys=("customer_id",),
    modified="modified_date",
    tracked=("name", "mobile", "email", "login_by_using", "gender", "dob", "anniversary",
             "preferences"),
    history_key="customer_hk",
    tags={"mobile": "PII", "gender": "PII", "dob": "PII", "email": "EMAIL"},
)

CUSTOMER_ADDRESS = FeedSpec(
    name="customer_address",
    raw_fields=("address_id", "customer_id_fk", "flat_no", "house_no", "floor", "building",
                "landmark", "locality", "city", "state", "pincode", "coordinates",
                "primary_flag", "address_type", "created_date", "modified_date"),
    columns=(
        C("address_id", "address_id", "long", strict=True),
        C("customer_id_fk", "customer_id_fk", "long", strict=True),
        C("flat_no", "flat_no"),
        C("house_no", "house_no"),
        C("floor", "floor"),
        C("building", "building"),
        C("landmark", "landmark"),
        C("locality", "locality"),
        C("city", "city"),
        C("state", "state"),
        C("pincode", "pincode"),
        C("coordinates", "coordinates"),
        C("primary_flag", "primary_flag"),
        C("address_type", "address_type"),
        C("created_date", "created_date", "timestamp"),
        C("modified_date", "modified_date", "timestamp"),
    ),
    keys=("address_id",),
    modified="modified_date",
    mode=PARTIAL,
    frozen=("customer_id_fk",),
    tracked=("customer_id_fk", "flat_no", "house_no", "floor", "building", "landmark",
             "locality", "city", "state", "pincode", "coordinates", "primary_flag",
             "address_type"),
    history_key="customer_address_hk",
)

MENU = FeedSpec(
    name="menu",
    raw_fields=("menu_id", "restaurant_id_fk", "item_name", "description", "price", "category",
                "availability", "item_type", "created_dt", "modified_dt"),
    columns=(
        C("menu_id", "menu_id", "long"),
        C("restaurant_id_fk", "restaurant_id_fk", "long"),
        C("item_name", "item_name", "trim"),
        C("description", "description", "trim"),
        C("price", "price", "decimal(10,2)"),
        C("category", "category", "trim"),
        C("availability", "availability", "boolean"),
        C("item_type", "item_type", "trim"),
        C("created_dt", "created_dt", "timestamp"),
        C("modified_dt", "modified_dt", "timestamp"),
    ),
    keys=("menu_id",),
    modified="modified_dt",
    tracked=("restaurant_id_fk", "item_name", "description", "price", "category",
             "availability", "item_type"),
    history_key="menu_dim_hk",
    tags={"price": "PRICE"},
)

DELIVERY_AGENT = FeedSpec(
    name="delivery_agent",
    raw_fields=("delivery_agent_id", "name", "phone", "vehicle_type", "location_id_fk",
                "status", "gender", "rating", "created_dt", "modified_dt"),
    columns=(
        C("delivery_agent_id", "delivery_agent_id", "long"),
        C("name", "name"),
        C("phone", "phone"),
        C("vehicle_type", "vehicle_type"),
        C("location_id_fk", "location_id_fk", "long"),
        C("status", "status"),
        C("gender", "gender"),
        C("rating", "rating", "decimal(4,2)"),
        C("created_dt", "created_dt", "timestamp_ntz"),
        C("modified_dt", "modified_dt", "timestamp_ntz"),
    ),
    keys=("delivery_agent_id",),
    modified="modified_dt",
    mode=PARTIAL,
    frozen=("name",),
    tracked=("name", "phone", "vehicle_type", "location_id_fk", "status", "gender", "rating"),
    history_key="delivery_agent_hk",
)

ORDERS = FeedSpec(
    name="orders",
    raw_fields=("order_id", "customer_id_fk", "restaurant_id_fk", "order_date", "total_amount",
                "status", "payment_method", "created_dt", "modified_dt"),
    columns=(
        C("order_id", "order_id", "long"),
        C("customer_id_fk", "customer_id_fk", "long"),
        C("restaurant_id_fk", "restaurant_id_fk", "long"),
        C("order_date", "order_date", "timestamp_ntz"),
        C("total_amount", "total_amount", "decimal(10,2)"),
        C("status", "status"),
        C("payment_method", "payment_method"),
        C("created_dt", "created_dt", "timestamp"),
        C("modified_dt", "modified_dt", "timestamp"),
    ),
    keys=("order_id",),
    modified="modified_dt",
    mode=PARTIAL,
    frozen=("customer_id_fk", "restaurant_id_fk", "order_date", "created_dt"),
)

ORDER_ITEM = FeedSpec(
    name="order_item",
    raw_fields=("order_item_id", "order_id_fk", "menu_id_fk", "quantity", "price", "subtotal",
                "created_dt", "modified_dt"),
    columns=(
        C("order_item_id", "order_item_id", "long"),
        C("order_id_fk", "order_id_fk", "long"),
        C("menu_id_fk", "menu_id_fk", "long"),
        C("quantity", "quantity", "decimal(10,2)"),
        C("price", "price", "decimal(10,2)"),
        C("subtotal", "subtotal", "decimal(10,2)"),
        C("created_dt", "created_dt", "timestamp_ntz"),
        C("modified_dt", "modified_dt", "timestamp_ntz"),
    ),
    keys=("order_item_id", "order_id_fk", "menu_id_fk"),
    modified="modified_dt",
    partition_key="order_id_fk",
)

DELIVERY = FeedSpec(
    name="delivery",
    raw_fields=("delivery_id", "order_id_fk", "delivery_agent_id_fk", "delivery_status",
                "estimated_time", "customer_address_id_fk", "delivery_date", "created_date",
                "modified_date"),
    columns=(
        C("delivery_id", "delivery_id", "long", strict=True),
        C("order_id_fk", "order_id_fk", "long", strict=True),
        C("delivery_agent_id_fk", "delivery_agent_id_fk", "long", strict=True),
        C("delivery_status", "delivery_status"),
        C("estimated_time", "estimated_time"),
        C("customer_address_id_fk", "customer_address_id_fk", "long"),
        C("delivery_date", "delivery_date", "timestamp_ntz", strict=True),
        C("created_date", "created_date", "timestamp_ntz", strict=True),
        C("modified_date", "modified_date", "timestamp_ntz", strict=True),
    ),
    keys=("delivery_id", "order_id_fk", "delivery_agent_id_fk"),
    modified="modified_date",
    partition_key="order_id_fk",
)

#: All feeds by name, in load (dependency) order.
FEEDS: dict[str, FeedSpec] = {
    f.name: f
    for f in (LOCATION, RESTAURANT, CUSTOMER, CUSTOMER_ADDRESS, MENU, DELIVERY_AGENT,
              ORDERS, ORDER_ITEM, DELIVERY)
}

#: Feeds that keep a type-2 history.
DIMENSION_FEEDS = ("location", "restaurant", "customer", "customer_address", "menu",
                   "delivery_agent")

#: History table name of each dimension feed.
HISTORY_TABLES = {
    "location": "restaurant_location_dim",
    "restaurant": "restaurant_dim",
    "customer": "customer_dim",
    "customer_address": "customer_address_dim",
    "menu": "menu_dim",
    "delivery_agent": "delivery_agent_dim",
}


def feed(name: str) -> FeedSpec:
    """Look a feed up by name (``orders``) or raw table name (``raw_orders``)."""
    return FEEDS[name.removeprefix("raw_")]
