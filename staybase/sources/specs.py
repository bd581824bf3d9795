"""Declarations of the twelve marketplace tables.

One ``TableSpec`` per table carries everything the library needs to know
about it: column names and Spark types in declared order, which columns are
required, their length limits and defaults, the primary key, the other unique
columns, the allowed values of status columns, numeric bounds, the stay-date
rule and the references between tables (with what a delete does to them).

Loading (typed scans), default filling, type coercion, the integrity checks
and cascading deletes are all driven from these declarations, so a rule is
stated once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Marker for a default that takes the batch's "now" timestamp.
NOW = object()


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type for a declared type name such as ``decimal(10,2)``."""
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unknown type {name}")


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str  # Spark SQL type name, e.g. "bigint", "decimal(10,2)"
    required: bool = False  # declared NOT NULL (keys are checked separately)
    max_length: int | None = None  # limit in characters for text columns
    default: object = None  # value for an omitted column; NOW for the batch time


@dataclass(frozen=True)
class Bound:
    """Numeric bound: ``low <= c`` (or ``low < c`` when strict) and ``c <= high``."""

    column: str
    low: object = None
    low_strict: bool = False
    high: object = None


@dataclass(frozen=True)
class Ref:
    """A reference ``column -> parent.parent_column``.

    ``cascade`` is True when deleting the parent deletes the child, False when
    the child blocks the delete.
    """

    column: str
    parent: str
    parent_column: str
    cascade: bool


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    bounds: tuple[Bound, ...] = ()
    refs: tuple[Ref, ...] = ()
    stay_dates: tuple[str, str] | None = None  # (check_in, check_out): out > in

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, spark_type(c.dtype), True) for c in self.columns]
        )

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


# Allowed values of the status and category columns, exactly as declared.
GENDERS = ("Male", "Female", "Other")
USER_STATUSES = ("Active", "Suspended", "Deactivated")
VERIFICATION_STATUSES = ("Pending", "Verified", "Rejected")
AVAILABILITY_STATUSES = ("Available", "Booked", "Unavailable", "Inactive")
BOOKING_STATUSES = ("Confirmed", "Cancelled", "Completed", "Pending")
PAYMENT_STATUSES = ("Pending", "Completed", "Failed", "Refunded")

USERS = TableSpec(
    name="users",
    columns=(
        Col("user_id", "bigint"),
        Col("full_name", "string", required=True, max_length=100),
        Col("email", "string", required=True, max_length=150),
        Col("phone", "string", max_length=20),
        Col("password", "string", required=True, max_length=255),
        Col("gender", "string", max_length=10),
        Col("created_at", "timestamp_ntz", default=NOW),
        Col("status", "string", max_length=20, default="Active"),
    ),
    key=("user_id",),
    unique=("email",),
    enums={"gender": GENDERS, "status": USER_STATUSES},
)

GUEST = TableSpec(
    name="guest",
    columns=(
        Col("user_id", "bigint"),
        Col("loyalty_points", "int", default=0),
        Col("travel_preferences", "string"),
    ),
    key=("user_id",),
    bounds=(Bound("loyalty_points", low=0),),
    refs=(Ref("user_id", "users", "user_id", cascade=True),),
)

HOST = TableSpec(
    name="host",
    columns=(
        Col("user_id", "bigint"),
        Col("host_since", "date"),
        Col("host_rating", "decimal(2,1)"),
        Col("verification_status", "string", max_length=20, default="Pending"),
    ),
    key=("user_id",),
    enums={"verification_status": VERIFICATION_STATUSES},
    bounds=(Bound("host_rating", low=0, high=5),),
    refs=(Ref("user_id", "users", "user_id", cascade=True),),
)

ADMINS = TableSpec(
    name="admins",
    columns=(
        Col("user_id", "bigint"),
        Col("role", "string", max_length=50),
        Col("access_level", "int"),
    ),
    key=("user_id",),
    bounds=(Bound("access_level", low=1, high=5),),
    refs=(Ref("user_id", "users", "user_id", cascade=True),),
)

PROPERTY = TableSpec(
    name="property",
    columns=(
        Col("property_id", "bigint"),
        Col("host_id", "bigint", required=True),
        Col("title", "string", required=True, max_length=150),
        Col("description", "string"),
        Col("property_type", "string", max_length=50),
        Col("country", "string", max_length=50),
        Col("city", "string", max_length=50),
        Col("state", "string", max_length=50),
        Col("pincode", "string", max_length=10),
        Col("latitude", "decimal(9,6)"),
        Col("longitude", "decimal(9,6)"),
    ),
    key=("property_id",),
    refs=(Ref("host_id", "host", "user_id", cascade=True),),
)

LISTING = TableSpec(
    name="listing",
    columns=(
        Col("listing_id", "bigint"),
        Col("property_id", "bigint", required=True),
        Col("created_at", "timestamp_ntz", default=NOW),
        Col("availability_status", "string", max_length=20, default="Available"),
        Col("price_per_night", "decimal(10,2)", required=True),
        Col("max_guests", "int"),
        Col("bedrooms", "int"),
        Col("bathrooms", "int"),
        Col("house_rules", "string"),
    ),
    key=("listing_id",),
    enums={"availability_status": AVAILABILITY_STATUSES},
    bounds=(
        Bound("price_per_night", low=0, low_strict=True),
        Bound("max_guests", low=0, low_strict=True),
        Bound("bedrooms", low=0),
        Bound("bathrooms", low=0),
    ),
    refs=(Ref("property_id", "property", "property_id", cascade=True),),
)

AMENITY = TableSpec(
    name="amenity",
    columns=(
        Col("amenity_id", "bigint"),
        Col("amenity_name", "string", required=True, max_length=100),
        Col("description", "string"),
    ),
    key=("amenity_id",),
)

LISTING_AMENITY = TableSpec(
    name="listing_amenity",
    columns=(Col("listing_id", "bigint"), Col("amenity_id", "bigint")),
    key=("listing_id", "amenity_id"),
    refs=(
        Ref("listing_id", "listing", "listing_id", cascade=True),
        Ref("amenity_id", "amenity", "amenity_id", cascade=True),
    ),
)

BOOKING = TableSpec(
    name="booking",
    columns=(
        Col("booking_id", "bigint"),
        Col("guest_id", "bigint", required=True),
        Col("listing_id", "bigint", required=True),
        Col("check_in_date", "date", required=True),
        Col("check_out_date", "date", required=True),
        Col("booking_date", "timestamp_ntz", default=NOW),
        Col("no_of_guests", "int"),
        Col("booking_status", "string", max_length=20, default="Confirmed"),
        Col("total_amount", "decimal(10,2)"),
        Col("admin_id", "bigint"),
    ),
    key=("booking_id",),
    enums={"booking_status": BOOKING_STATUSES},
    bounds=(Bound("no_of_guests", low=0, low_strict=True), Bound("total_amount", low=0)),
    refs=(
        Ref("guest_id", "guest", "user_id", cascade=False),
        Ref("listing_id", "listing", "listing_id", cascade=False),
        Ref("admin_id", "admins", "user_id", cascade=False),
    ),
    stay_dates=("check_in_date", "check_out_date"),
)

PAYMENT = TableSpec(
    name="payment",
    columns=(
        Col("payment_id", "bigint"),
        Col("booking_id", "bigint", required=True),
        Col("amount", "decimal(10,2)", required=True),
        Col("payment_date", "timestamp_ntz", default=NOW),
        Col("payment_method", "string", max_length=50),
        Col("payment_status", "string", max_length=20, default="Pending"),
        Col("transaction_ref", "string", max_length=100),
    ),
    key=("payment_id",),
    unique=("transaction_ref",),
    enums={"payment_status": PAYMENT_STATUSES},
    bounds=(Bound("amount", low=0),),
    refs=(Ref("booking_id", "booking", "booking_id", cascade=True),),
)

REVIEW = TableSpec(
    name="review",
    columns=(
        Col("review_id", "bigint"),
        Col("booking_id", "bigint", required=True),
        Col("guest_id", "bigint", required=True),
        Col("listing_id", "bigint", required=True),
        Col("rating", "int", required=True),
        Col("comment", "string"),
        Col("review_date", "timestamp_ntz", default=NOW),
    ),
    key=("review_id",),
    bounds=(Bound("rating", low=1, high=5),),
    refs=(
        Ref("booking_id", "booking", "booking_id", cascade=True),
        Ref("guest_id", "guest", "user_id", cascade=False),
        Ref("listing_id", "listing", "listing_id", cascade=False),
    ),
)

CANCELLATION = TableSpec(
    name="cancellation",
    columns=(
        Col("cancellation_id", "bigint"),
        Col("booking_id", "bigint", required=True),
        Col("cancelled_by", "bigint", required=True),
        Col("cancellation_date", "timestamp_ntz", default=NOW),
        Col("refund_amount", "decimal(10,2)"),
        Col("reason", "string"),
    ),
    key=("cancellation_id",),
    unique=("booking_id",),
    bounds=(Bound("refund_amount", low=0),),
    refs=(
        Ref("booking_id", "booking", "booking_id", cascade=True),
        Ref("cancelled_by", "users", "user_id", cascade=False),
    ),
)

# Parents before children, the order in which tables are created and loaded.
SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        USERS,
        GUEST,
        HOST,
        ADMINS,
        PROPERTY,
        LISTING,
        AMENITY,
        LISTING_AMENITY,
        BOOKING,
        PAYMENT,
        REVIEW,
        CANCELLATION,
    )
}

TABLE_NAMES: tuple[str, ...] = tuple(SPECS)


def spec(name: str) -> TableSpec:
    return SPECS[name]


def all_refs() -> list[tuple[str, Ref]]:
    """Every declared reference as (child table, reference), parents first."""
    return [(s.name, r) for s in SPECS.values() for r in s.refs]
