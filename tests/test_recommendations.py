"""Recommended stays: what later stays say of them, separate markets, and guests with few choices left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staybase.functions.places import ranked
from staybase.operators.recommendations import stay_recommendations
from staybase.plans import jobs
from staybase.sources.specs import SPECS
from staybase.sources.tables import load_table, table_path
from tests.conftest import data_dir
from tests.test_edge_cases import store

DAY = dt.datetime(2025, 5, 1)
CUT = dt.date(2026, 1, 1)


def test_later_stays_are_found_at_least_as_often_as_by_popularity(spark):
    root = data_dir("sf0.1")
    booking = load_table(spark, SPECS["booking"], table_path(root, "booking"))
    stays = booking.where("booking_status in ('Confirmed', 'Completed') and guest_id is not null")
    stays = stays.select("guest_id", "listing_id", (F.col("booking_date") < "2026-01-01").alias("known")).distinct().toPandas()
    listing = load_table(spark, SPECS["listing"], table_path(root, "listing"))
    active = {r.listing_id for r in listing.where("availability_status = 'Available'").select("listing_id").collect()}
    before, later = (set(stays[stays.known.eq(k)][["guest_id", "listing_id"]].itertuples(index=False, name=None)) for k in (True, False))
    counts = stays[stays.known].listing_id.value_counts()
    popular = [i for i in counts.index if i in active]
    guests = {g for g, _ in before}

    rows = [tuple(r) for r in jobs.stay_recommendations(spark, root).collect()]
    pairs = {(g, i) for g, _, i in rows}
    assert len(rows) == len(pairs) == 10 * len(guests) and {g for g, _, _ in rows} == guests
    assert not pairs & before and {i for _, i in pairs} <= active
    plain = 0
    for g in {g for g, _ in later} & guests:
        free = (i for i in popular if (g, i) not in before)
        plain += sum((g, i) in later for i, _ in zip(free, range(10), strict=False))
    assert plain >= 100 and len(pairs & later) >= plain


def test_markets_are_not_mixed_and_every_choice_is_offered(spark):
    # two markets without a common guest; the first is larger, so its listings are more popular
    stays = [(g, (g + k) % 20) for g in range(200) for k in (0, 1, 7)]
    stays += [(1000 + g, 100 + (g + k) % 12) for g in range(60) for k in (0, 1, 5)]
    stays += [(5000, 500)]  # alone in its market
    booking = [
        {"booking_id": i, "guest_id": g, "listing_id": n, "booking_status": "Completed", "booking_date": DAY}
        for i, (g, n) in enumerate(stays + stays[:9])
    ]
    booking += [{"booking_id": 9000, "guest_id": 7000, "listing_id": 1, "booking_status": "Cancelled", "booking_date": DAY}]
    listing = [{"listing_id": i, "availability_status": "Available"} for i in (*range(20), *range(100, 112), 500)]
    listing += [{"listing_id": 900, "availability_status": "Booked"}]
    t = store(spark, booking=booking, listing=listing)
    found: dict[int, list[int]] = {}
    for r in stay_recommendations(t, CUT).orderBy("guest_id", "rank").collect():
        found.setdefault(r.guest_id, []).append(r.listing_id)
        assert r.rank == len(found[r.guest_id])
    taken: dict[int, set[int]] = {}
    for g, n in stays:
        taken.setdefault(g, set()).add(n)
    assert found.keys() == taken.keys()
    for g, offered in found.items():
        market = set(range(20)) if g < 1000 else set(range(100, 112)) if g < 5000 else {500}
        assert len(set(offered)) == 10 and not set(offered) & taken[g]
        left = min(10, len(market - taken[g]))
        assert set(offered[:left]) <= market

    assert all(len(x) == 33 - len(taken[g]) for g, x in _all(stay_recommendations(t, CUT, top=50)).items())
    assert stay_recommendations(store(spark, booking=[], listing=listing), CUT).count() == 0


def _all(rows):
    return {r.guest_id: r.x for r in rows.groupBy("guest_id").agg(F.collect_set("listing_id").alias("x")).collect()}


def test_places_count_up_within_a_group_that_fills_many_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 9 == 0, 1).otherwise(0).alias("kind"), (F.col("id") * 37 % 5000).alias("x"))
    got: dict[int, list[tuple[int, int]]] = {}
    for r in ranked(rows, "kind", [F.desc("x")]).collect():
        got.setdefault(r.kind, []).append((r.place, -r.x))
    for places in got.values():
        assert [p for p, _ in sorted(places)] == list(range(1, len(places) + 1)) and sorted(places) == sorted(places, key=lambda p: p[1])
