"""Offers for lost stays where nearly the whole city is taken."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from staybase.operators.availability import availability_index
from staybase.operators.rebooking import rebooking_offers
from tests.test_edge_cases import store

DAY = dt.date(2026, 7, 1)


def test_a_stay_tries_the_whole_city_if_it_has_to(spark):
    """Two hundred cheap listings are taken, so the few free ones are found in a later round."""
    n, free = 230, {205: 1, 215: 8, 229: 8}
    arrive, leave = DAY + dt.timedelta(10), DAY + dt.timedelta(13)
    stay = {"check_in_date": arrive, "check_out_date": leave, "no_of_guests": 2}
    t = store(
        spark,
        users=[{"user_id": 1, "status": "Active"}, {"user_id": 2, "status": "Suspended"}],
        property=[{"property_id": 1, "host_id": 1, "city": "C"}, {"property_id": 2, "host_id": 2, "city": "C"}, {"property_id": 3, "host_id": 2}],
        listing=[
            {"listing_id": i, "property_id": 1, "availability_status": "Available", "price_per_night": D(i) + 1, "max_guests": free.get(i, 4)}
            for i in range(n)
        ]
        + [{"listing_id": 900 + p, "property_id": p, "availability_status": "Available", "price_per_night": D(1), "max_guests": 9} for p in (2, 3)],
        booking=[{"booking_id": i, "guest_id": 7, "listing_id": i, "booking_status": "Pending", **stay} for i in range(n) if i not in free]
        + [
            {"booking_id": 1000, "guest_id": 8, "listing_id": 902, "booking_status": "Confirmed", **stay},
            {"booking_id": 1001, "guest_id": 8, "listing_id": 903, "booking_status": "Confirmed", **stay},  # in no city
            {"booking_id": 1002, "guest_id": 8, "listing_id": 215, "booking_status": "Cancelled", **stay},
            {"booking_id": 1003, "guest_id": 9, "listing_id": 215, "booking_status": "Cancelled", **stay},
            {"booking_id": 1004, "guest_id": 9, "listing_id": 902, "booking_status": "Confirmed", **stay, "no_of_guests": None},
        ],
        cancellation=[{"cancellation_id": 1, "booking_id": 1002, "cancelled_by": 1}, {"cancellation_id": 2, "booking_id": 1003, "cancelled_by": 9}],
    )
    rows = rebooking_offers(t, availability_index(t), DAY).collect()
    assert {(r.booking_id, r.rank, r.guest_id, r.offered_listing_id, r.stay_price) for r in rows} == {
        (1000, 1, 8, 215, D(648)), (1000, 2, 8, 229, D(690)), (1002, 1, 8, 229, D(690)),
    }
    assert rebooking_offers(store(spark), availability_index(t), DAY).count() == 0
