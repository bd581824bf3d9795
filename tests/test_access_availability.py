"""Who sees which bookings, which nights are taken, and how long bookings last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staybase.operators import access, availability, insights, timing
from staybase.sources.tables import load_tables
from tests.conftest import data_dir
from tests.test_plans import plan


def test_a_viewer_sees_the_bookings_counted_for_them(spark):
    t = load_tables(spark, data_dir("odd"))
    counted = {r["user_id"]: (r["visible_bookings"], r["visible_amount"]) for r in access.visible_bookings(t).collect()}
    busy = [u for u, _ in sorted(counted.items(), key=lambda x: -x[1][0])]
    admin = t["admins"].join(t["users"], "user_id", "left_semi").first()["user_id"]
    both = t["guest"].join(t["host"], "user_id").join(t["users"], "user_id", "left_semi").first()["user_id"]
    for user in {admin, both, busy[41], busy[45], busy[-1]}:
        seen = access.bookings_seen_by(t, user)
        assert seen.columns == t["booking"].columns
        amount = F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)")
        assert tuple(seen.agg(F.count("*"), amount).first()) == counted[user]
    assert access.bookings_seen_by(t, -5).count() == 0
    assert access.bookings_seen_by(t, t["guest"].join(t["users"], "user_id", "left_anti").first()["user_id"]).count() == 0


def test_own_bookings_in_own_listings_count_once(spark):
    ids = lambda *rows: spark.createDataFrame([(r,) for r in rows], "user_id long")
    t = {
        "users": ids(1, 2, 3, 4), "guest": ids(1, 2, 9), "host": ids(1, 3), "admins": ids(4),
        "property": spark.createDataFrame([(10, 1), (11, 3), (12, 2)], "property_id long, host_id long"),
        "listing": spark.createDataFrame([(20, 10), (21, 11), (22, 12)], "listing_id long, property_id long"),
        "booking": spark.createDataFrame(
            [(1, 1, 20, 5), (1, 1, 20, 5), (2, 2, 20, None), (3, 1, 21, 7), (4, None, 21, 1), (5, 9, 99, 2), (6, 3, 22, 3)],
            "booking_id long, guest_id long, listing_id long, total_amount int",
        ),
    }
    want = {1: (3, 12), 2: (1, 0), 3: (2, 8), 4: (6, 18)}
    assert {r[0]: (r[1], int(r[2])) for r in access.visible_bookings(t).collect()} == want
    assert {u: access.bookings_seen_by(t, u).count() for u in want} == {u: n for u, (n, _) in want.items()}
    assert {r[0] for r in access.bookings_seen_by(t, 1).collect()} == {1, 2, 3}


def test_a_guests_own_bookings_are_filtered_in_the_scan(spark):
    t = load_tables(spark, data_dir("odd"))
    guest = t["guest"].join(t["users"], "user_id", "left_semi").join(t["host"].union(t["host"]).select("user_id"), "user_id", "left_anti")
    viewer = guest.join(t["admins"], "user_id", "left_anti").first()["user_id"]
    assert f"EqualTo(guest_id,{viewer})" in plan(access.bookings_seen_by(t, viewer))


def test_many_searches_from_one_index_equal_single_ones(spark):
    t = load_tables(spark, data_dir("sf0.01"), ["listing", "property", "booking"])
    t["booking"] = t["booking"].where("check_in_date < check_out_date")
    cities = [r["city"] for r in t["property"].groupBy("city").count().where("city is not null").orderBy(F.desc("count"), "city").limit(2).collect()]
    start = dt.date(2026, 7, 1)
    asked = [
        (i, city, start + dt.timedelta(days=7 * i), start + dt.timedelta(days=7 * i + stay), party)
        for i, (city, stay, party) in enumerate([(cities[0], 1, 1), (cities[1], 7, 2), (cities[0], 90, 4), (cities[1], 200, 1), ("nowhere", 2, 1)])
    ]
    searches = spark.createDataFrame(asked, "search_id int, city string, arrive date, leave date, party int")
    found = availability.search_listings(t, searches, availability.availability_index(t)).collect()
    for search_id, city, arrive, leave, party in asked:
        want = insights.available_listing_search(t, city, arrive, leave, party).collect()
        got = {(r["listing_id"], r["stay_price"]) for r in found if r["search_id"] == search_id}
        assert got == {(r["listing_id"], r["stay_price"]) for r in want}


def test_the_index_holds_each_night_once(spark):
    day = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=n)
    stays = [(0, 64), (63, 65), (64, 128), (127, 128), (-3, 2), (10, 10), (12, 11), (5, 300)]
    booking = spark.createDataFrame([(i, day(a), day(b), "Confirmed") for i, (a, b) in enumerate(stays)], "listing_id int, check_in_date date, check_out_date date, booking_status string")
    taken = {i: set() for i in range(len(stays))}
    for r in availability.availability_index({"booking": booking}).collect():
        taken[r["listing_id"]] |= {r["block"] * 64 + bit for bit in range(64) if r["taken"] >> bit & 1}
    assert taken == {i: set(range(a, b)) for i, (a, b) in enumerate(stays)}


def test_open_bookings_count_as_long_as_they_are_watched(spark):
    at = lambda day: dt.datetime(2026, 6, day, 12)
    booked = [  # made on, check-in, status, cancelled on
        (1, 11, "Confirmed", None), (1, 20, "Cancelled", 3), (1, 20, "Cancelled", 3), (28, 30, "Pending", None),
        (1, 5, "Cancelled", 9), (10, 20, "Cancelled", 8), (1, 20, "Cancelled", None), (1, 30, None, 11),
    ]
    booking = spark.createDataFrame(
        [(i, at(made), dt.date(2026, 6, into), status) for i, (made, into, status, _) in enumerate(booked)],
        "booking_id int, booking_date timestamp_ntz, check_in_date date, booking_status string",
    )
    gone = [(i, at(x[3])) for i, x in enumerate(booked) if x[3]] + [(7, at(25)), (0, None)]
    cancelled = spark.createDataFrame(gone, "booking_id int, cancellation_date timestamp_ntz")
    curve = timing.cancellation_timing({"booking": booking, "cancellation": cancelled}, dt.date(2026, 7, 1)).orderBy("day").collect()
    # watched for 10, 2, 2, 2, 4, 0 and 10 days; the one cancelled on an unknown day is left out
    assert [tuple(r)[:3] for r in curve] == [(0, 7, 1), (2, 6, 2), (10, 2, 1)]
    assert [round(r["still_booked"], 9) for r in curve] == [round(x, 9) for x in (6 / 7, 6 / 7 * 4 / 6, 6 / 7 * 4 / 6 / 2)]
