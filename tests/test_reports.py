"""The read model and the ten reports on a small store, with the rows that each should give."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from staybase.operators import reports
from staybase.sources.specs import SPECS


def day(month: int, of_month: int) -> dt.date:
    return dt.date(2026, month, of_month)


def noon(month: int, of_month: int) -> dt.datetime:
    return dt.datetime(2026, month, of_month, 12)


# Repeated rows, near-miss statuses, missing values and a stay on an inactive listing are deliberate.
STAY = (1000, 3, 100, day(6, 11), day(6, 14), noon(5, 2), 1, "Completed", D("150.00"), None)
PAID = (1, 1000, D("150.00"), None, None, "Completed", None)
RATED = (2, 1001, 4, 100, 4, None, None)
ROWS = {
    # made-up accounts for the test
    "users": [(i, n, f"{n}@example.test", None, "hash", None, None, "Active") for i, n in enumerate(["Ann", "Ben", "Cy", "Di"], 1)],
    "host": [(1, None, None, None), (2, None, None, None)],
    "guest": [(3, 0, None), (4, 0, None)],
    "property": [
        (i, host, title, None, "Flat", "Land", city, None, None, None, None)
        for i, host, title, city in ((10, 1, "Loft", "X"), (20, 2, "Barn", "X"), (30, 2, "Hut", None))
    ],
    "listing": [
        (i, place, noon(6, 11), status, D(price), 2, 1, 1, None)
        for i, place, status, price in (
            (100, 10, "Available", "50.00"), (200, 20, "Available", "100.00"),
            (300, 30, "Inactive", "80.00"), (400, 10, "available", "60.00"),
        )
    ],
    "amenity": [(1, "Wi-Fi", None), (2, "Wi-Fi", None), (3, "Pool", None)],
    "listing_amenity": [(100, 1), (100, 1), (200, 2), (100, 3), (300, 3), (100, None)],
    "booking": [
        STAY, STAY,
        (1001, 4, 100, day(6, 20), day(6, 22), noon(5, 20), 1, "Confirmed", D("110.50"), None),
        (1002, 3, 200, day(6, 10), day(6, 15), noon(6, 1), 1, "Cancelled", D("500.00"), None),
        (1003, 4, 200, day(6, 1), day(6, 3), noon(6, 1), 1, "Completed", D("200.00"), None),
        (1004, 4, 300, day(6, 1), day(6, 3), noon(6, 1), 1, "completed", D("9.00"), None),
    ],
    "payment": [
        PAID, PAID, (2, 1000, D("10.00"), None, None, "Failed", None),
        (3, 1003, None, None, None, "Completed", None), (4, 1003, D("1.00"), None, None, None, None),
    ],
    "review": [
        (1, 1000, 3, 100, 5, None, None), RATED, RATED,
        (3, 1002, 3, 200, None, None, None), (4, 1002, 3, 200, 3, None, None),
    ],
    "cancellation": [(1, 1002, 3, None, D("250.00"), None), (2, 1003, 1, None, D("9.00"), None), (3, 1001, 3, None, None, None)],
}

EXPECTED = {
    "active_listings_with_ratings": [
        (100, "Loft", "X", "Land", D("50.00"), 2, "Ann", D("4.50"), 2),
        (200, "Barn", "X", "Land", D("100.00"), 2, "Ben", D("3.00"), 2),
    ],
    "top_rated_listings": [(100, "Loft", "X", D("4.50"), 2), (200, "Barn", "X", D("3.00"), 2)],
    "host_revenue": [("Ann", 1, 2, D("260.50")), ("Ben", 2, 1, D("200.00"))],
    "listing_occupancy": [
        (100, "Loft", 5, 20, D("25.00")), (200, "Barn", 2, 20, D("10.00")), (300, "Hut", None, 20, None), (400, "Loft", None, 20, None)
    ],
    "guest_cancellations": [("Cy", 3, 2, D("250.00"))],
    "amenity_popularity": [("Wi-Fi", 2), ("Pool", 1)],
    "monthly_booking_trend": [(dt.datetime(2026, 5, 1), 2, D("260.50")), (dt.datetime(2026, 6, 1), 1, D("200.00"))],
    "city_average_price": [(None, 1, D("80.00")), ("X", 3, D("70.00"))],
    "payment_status_breakdown": [("Completed", 2, D("150.00")), ("Failed", 1, D("10.00")), (None, 1, D("1.00"))],
    "unreviewed_stays": [("Di", 1003, day(6, 3))],
    "best_value_listings": [("Loft", "X", D("50.00"), D("4.50"), 2)],
}
UNORDERED = {"active_listings_with_ratings", "payment_status_breakdown"}


@pytest.fixture(scope="module")
def store(spark):
    return {n: spark.createDataFrame(ROWS.get(n, []), SPECS[n].struct) for n in SPECS}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_rows(store, name):
    today = {"as_of": day(7, 1)} if name == "listing_occupancy" else {}
    got = [tuple(r) for r in getattr(reports, name)(store, **today).collect()]
    want = EXPECTED[name]
    assert sorted(got, key=str) == sorted(want, key=str) if name in UNORDERED else got == want
