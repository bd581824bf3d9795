"""Hand-written edge cases with literal expected rows (order checked where a report sorts)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from staybase.operators import changes, reports
from staybase.sources.batches import apply_defaults
from staybase.sources.specs import SPECS

AS_OF = dt.date(2026, 7, 1)


def make(spark, table, rows):
    """A typed table from dicts; columns a row leaves out are NULL."""
    cols = SPECS[table].column_names
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SPECS[table].struct)


def store(spark, **tables):
    return {n: make(spark, n, tables.get(n, [])) for n in SPECS}


def _host(uid, name):
    # made-up people for the test
    users = {"user_id": uid, "full_name": name, "email": f"h{uid}@example.test", "password": "x"}
    return users, {"user_id": uid}


def _world(spark, listings, reviews=(), bookings=(), cities=None):
    """One host (user 1) owning one property per listing (property id = listing id)."""
    u, h = _host(1, "Host")
    cities = cities or {}
    props = [{"property_id": l["listing_id"], "host_id": 1, "title": f"T{l['listing_id']}",
              "city": cities.get(l["listing_id"], "C")} for l in listings]
    ls = [{"property_id": l["listing_id"], "availability_status": "Available", **l} for l in listings]
    return store(spark, users=[u], host=[h], property=props, listing=ls, review=list(reviews), booking=list(bookings))


def _reviews(listing_id, ratings, start=0):
    return [{"review_id": start + i, "booking_id": 1, "guest_id": 1, "listing_id": listing_id, "rating": r}
            for i, r in enumerate(ratings)]


def test_mean_is_exact_at_the_half_cent(spark):
    t = _world(spark, [{"listing_id": 1, "price_per_night": D("10.00")}], _reviews(1, [1] * 199 + [2]))
    row = reports.active_listings_with_ratings(t).first()
    assert row["avg_rating"] == D("1.01") and row["review_count"] == 200


def test_city_mean_price_is_not_rounded_twice(spark):
    listings = [{"listing_id": i, "price_per_night": D("1.01")} for i in range(10000)]
    listings += [{"listing_id": 10000 + i, "price_per_night": D("1.00")} for i in range(10001)]
    row = reports.city_average_price(_world(spark, listings)).first()
    assert (row["city"], row["listing_count"], row["avg_price_per_night"]) == ("C", 20001, D("1.00"))


def test_top_k_ties_keep_the_lowest_ids(spark):
    listings = [{"listing_id": i, "price_per_night": D("5.00")} for i in range(1, 8)]
    reviews = [r for i in range(1, 7) for r in _reviews(i, [4, 5], start=10 * i)]
    reviews += _reviews(7, [5], start=100)  # one review only: not a candidate
    got = [r["listing_id"] for r in reports.top_rated_listings(_world(spark, listings, reviews)).collect()]
    assert got == [1, 2, 3, 4, 5]


def test_namesake_hosts_stay_apart_and_null_revenue_sorts_first(spark):
    users = [{"user_id": u, "full_name": "Sam", "email": f"s{u}@example.test", "password": "x"} for u in (1, 2, 3)]
    host = [{"user_id": u} for u in (1, 2, 3)]
    prop = [{"property_id": u, "host_id": u, "title": "T"} for u in (1, 2, 3)]
    listing = [{"listing_id": u, "property_id": u, "price_per_night": D("1.00")} for u in (1, 2, 3)]
    day = dt.date(2026, 1, 1)
    booking = [
        {"booking_id": 1, "listing_id": 1, "booking_status": "Confirmed", "total_amount": D("100.00")},
        {"booking_id": 2, "listing_id": 2, "booking_status": "Completed", "total_amount": D("50.00")},
        {"booking_id": 3, "listing_id": 3, "booking_status": "Confirmed", "total_amount": None},
    ]
    booking = [{**b, "guest_id": 9, "check_in_date": day, "check_out_date": day} for b in booking]
    t = store(spark, users=users, host=host, property=prop, listing=listing, booking=booking)
    got = [tuple(r) for r in reports.host_revenue(t).collect()]
    assert got == [("Sam", 3, 1, None), ("Sam", 1, 1, D("100.00")), ("Sam", 2, 1, D("50.00"))]


def test_occupancy_idle_listing_last_and_days_listed_at_least_one(spark):
    today = dt.datetime(2026, 7, 1)
    listings = [
        {"listing_id": 1, "price_per_night": D("1.00"), "created_at": today},
        {"listing_id": 2, "price_per_night": D("1.00"), "created_at": dt.datetime(2027, 1, 1)},
        {"listing_id": 3, "price_per_night": D("1.00"), "created_at": None},
        {"listing_id": 4, "price_per_night": D("1.00"), "created_at": dt.datetime(2026, 1, 1)},
    ]
    stay = {"guest_id": 9, "check_in_date": dt.date(2026, 7, 2), "check_out_date": dt.date(2026, 7, 5)}
    bookings = [{"booking_id": i, "listing_id": i, "booking_status": "Confirmed", **stay} for i in (1, 2, 3)]
    bookings.append({"booking_id": 4, "listing_id": 4, "booking_status": "Cancelled", **stay})
    got = [tuple(r) for r in reports.listing_occupancy(_world(spark, listings, bookings=bookings), AS_OF).collect()]
    assert got == [
        (1, "T1", 3, 1, D("300.00")),
        (2, "T2", 3, 1, D("300.00")),
        (3, "T3", 3, 1, D("300.00")),
        (4, "T4", None, 181, None),
    ]


def test_cancellations_by_non_guests_are_not_credited(spark):
    u, h = _host(1, "Host")
    g = {"user_id": 2, "full_name": "Guest", "email": "g@example.test", "password": "x"}
    cancels = [
        {"cancellation_id": 1, "booking_id": 1, "cancelled_by": 1, "refund_amount": D("5.00")},
        {"cancellation_id": 2, "booking_id": 2, "cancelled_by": 2, "refund_amount": None},
    ]
    t = store(spark, users=[u, g], host=[h], guest=[{"user_id": 2}], cancellation=cancels)
    assert [tuple(r) for r in reports.guest_cancellations(t).collect()] == [("Guest", 2, 1, None)]


def test_same_named_amenities_on_one_listing_count_twice(spark):
    t = _world(spark, [{"listing_id": 1, "price_per_night": D("1.00")}])
    t["amenity"] = make(spark, "amenity", [{"amenity_id": 1, "amenity_name": "Wi-Fi"}, {"amenity_id": 2, "amenity_name": "Wi-Fi"}])
    t["listing_amenity"] = make(spark, "listing_amenity", [{"listing_id": 1, "amenity_id": 1}, {"listing_id": 1, "amenity_id": 2}])
    assert [tuple(r) for r in reports.amenity_popularity(t).collect()] == [("Wi-Fi", 2)]


def test_null_groups_and_their_placement(spark):
    day = dt.date(2026, 1, 1)
    base = {"guest_id": 9, "listing_id": 1, "check_in_date": day, "check_out_date": day, "booking_status": "Confirmed"}
    bookings = [
        {"booking_id": 1, "booking_date": None, "total_amount": D("1.00"), **base},
        {"booking_id": 2, "booking_date": dt.datetime(2026, 3, 4, 5), "total_amount": D("2.00"), **base},
    ]
    trend = [tuple(r) for r in reports.monthly_booking_trend(store(spark, booking=bookings)).collect()]
    assert trend == [(dt.datetime(2026, 3, 1), 1, D("2.00")), (None, 1, D("1.00"))]
    payments = [
        {"payment_id": 1, "booking_id": 1, "amount": D("3.00"), "payment_status": None},
        {"payment_id": 2, "booking_id": 1, "amount": None, "payment_status": "Failed"},
    ]
    got = [tuple(r) for r in reports.payment_status_breakdown(store(spark, payment=payments)).collect()]
    assert got == [("Failed", 1, None), (None, 1, D("3.00"))]


def test_unreviewed_stays_skip_reviewed_ones(spark):
    g = {"user_id": 2, "full_name": "Guest", "email": "g@example.test", "password": "x"}
    out = dt.date(2026, 2, 2)
    bookings = [
        {"booking_id": b, "guest_id": 2, "listing_id": 1, "check_in_date": dt.date(2026, 2, 1),
         "check_out_date": out, "booking_status": "Completed"}
        for b in (1, 2)
    ]
    reviews = [{"review_id": r, "booking_id": 2, "guest_id": 2, "listing_id": 1, "rating": 5} for r in (1, 2)]
    t = store(spark, users=[g], guest=[{"user_id": 2}], booking=bookings, review=reviews)
    assert [tuple(r) for r in reports.unreviewed_stays(t).collect()] == [("Guest", 1, out)]


def test_best_value_rules(spark):
    listings = [
        {"listing_id": 1, "price_per_night": D("10.00")},  # 199 fours and a three: 3.995 rounds to 4.00
        {"listing_id": 2, "price_per_night": D("40.00")},  # unreviewed, still in the city mean
        {"listing_id": 3, "price_per_night": D("25.00")},  # rated 5 but priced exactly at the mean
        {"listing_id": 4, "price_per_night": D("1.00")},  # rated 5, cheap, but no city
    ]
    reviews = _reviews(1, [4] * 199 + [3]) + _reviews(3, [5], start=1000) + _reviews(4, [5], start=2000)
    t = _world(spark, listings, reviews, cities={4: None})
    got = [tuple(r) for r in reports.best_value_listings(t).collect()]
    assert got == [("T1", "C", D("10.00"), D("4.00"), 200)]
    v = {r["listing_id"]: r for r in reports.active_listings_with_ratings(t).collect()}
    assert v[2]["avg_rating"] is None and v[2]["review_count"] == 0


def test_defaulted_status_marks_a_listing_but_null_does_not(spark):
    listing = make(spark, "listing", [
        {"listing_id": 1, "property_id": 1, "availability_status": "Inactive", "price_per_night": D("1.00")},
        {"listing_id": 2, "property_id": 1, "availability_status": "Available", "price_per_night": D("1.00")},
    ])
    day = dt.date(2026, 1, 1)
    omitted = spark.createDataFrame(
        [(1, 9, 1, day, day)], "booking_id bigint, guest_id bigint, listing_id bigint, check_in_date date, check_out_date date"
    )
    explicit_null = spark.createDataFrame(
        [(2, 9, 2, day, day, None)],
        "booking_id bigint, guest_id bigint, listing_id bigint, check_in_date date, check_out_date date, booking_status string",
    )
    batch = apply_defaults(omitted, SPECS["booking"], dt.datetime(2026, 7, 1)).unionByName(
        apply_defaults(explicit_null, SPECS["booking"], dt.datetime(2026, 7, 1))
    )
    got = {r["listing_id"]: r["availability_status"] for r in changes.mark_listings_booked(listing, batch).collect()}
    assert got == {1: "Booked", 2: "Available"}


def test_duplicate_accounts_ignore_case_and_surrounding_spaces(spark):
    from pyspark.sql import functions as F

    from staybase.operators import insights
    from staybase.sources.tables import load_tables
    from tests.conftest import data_dir

    t = load_tables(spark, data_dir("sf0.01"), ["users"])
    changed = t["users"].withColumn(
        "email",
        F.when(F.col("user_id") % 2 == 0, F.concat(F.lit("  "), F.upper("email"), F.lit("\t"))).otherwise(F.col("email")),
    )
    a = sorted(tuple(r) for r in insights.duplicate_accounts(t).collect())
    b = sorted(tuple(r) for r in insights.duplicate_accounts({"users": changed}).collect())
    assert a == b and a


def test_monthly_host_revenue_adds_up_to_host_revenue(spark):
    from pyspark.sql import functions as F

    from staybase.operators import insights
    from staybase.sources.tables import load_tables
    from tests.conftest import data_dir

    t = load_tables(spark, data_dir("odd"))
    monthly = insights.host_monthly_revenue(t).groupBy("host_id").agg(
        F.sum("bookings").alias("b"), F.sum("revenue").cast("decimal(20,2)").alias("r")
    )
    totals = {r["host_id"]: (r["total_bookings"], r["total_revenue"]) for r in reports.host_revenue(t).collect()}
    sums = {r["host_id"]: (r["b"], r["r"]) for r in monthly.collect()}
    assert totals and all(sums[h] == v for h, v in totals.items())


def test_stated_laws_hold_on_the_odd_tables(spark):
    from pyspark.sql import functions as F

    from staybase.operators import insights, stays
    from staybase.sources.tables import load_tables
    from tests.conftest import data_dir

    t = load_tables(spark, data_dir("odd"))
    hist = insights.rating_histogram(t).groupBy("listing_id").agg(F.sum("reviews").alias("n"))
    stats = insights.listing_review_stats(t).where("review_count > 0").select("listing_id", "review_count")
    assert hist.join(t["listing"].select("listing_id"), "listing_id", "left_semi").join(stats, "listing_id").where(
        "n <> review_count"
    ).count() == 0
    nights = stays.stays(t).agg(F.sum(F.datediff("check_out_date", "check_in_date"))).first()[0]
    assert stays.listing_night_calendar(t).agg(F.sum("stays")).first()[0] == nights
    assert reports.payment_status_breakdown(t).agg(F.sum("payment_count")).first()[0] == t["payment"].distinct().count()
    cohorts = insights.guest_cohort_retention(t).where("months_after = 0")
    assert cohorts.count() > 0 and cohorts.where("guests <> cohort_size").count() == 0


def test_dedup_snapshot_is_idempotent_and_one_row_per_booking(spark, tmp_path):
    from staybase.plans import jobs
    from staybase.sources.tables import load_tables, table_path
    from tests.conftest import data_dir

    root = data_dir("odd")
    once = jobs.booking_dedup_snapshot(spark, root)
    ids = load_tables(spark, root, ["booking"])["booking"].select("booking_id").distinct().count()
    assert once.count() == ids
    again_root = str(tmp_path)
    once.write.parquet(table_path(again_root, "booking"))
    twice = jobs.booking_dedup_snapshot(spark, again_root)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
