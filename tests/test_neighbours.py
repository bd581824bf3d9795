"""Listings around others: borders of the map, distances near the limit and crowded places."""

from __future__ import annotations

import math
import random
from decimal import Decimal as D

from staybase.operators import neighbours
from tests.test_edge_cases import store


def nearby(spark, places, **options):
    """Listings near each of ``places``, given as (latitude, longitude, price); listing and property ids count up."""
    props = [{"property_id": i, "host_id": 1, "latitude": a, "longitude": b} for i, (a, b, _) in enumerate(places)]
    offers = [
        {"listing_id": i, "property_id": i, "availability_status": "Available", "price_per_night": p}
        for i, (_, _, p) in enumerate(places)
    ]
    rows = neighbours.nearby_price_comparison(store(spark, property=props, listing=offers), **options).collect()
    return {r.listing_id: (r.nearby_listings, r.nearby_avg_price) for r in rows}


def test_the_meridian_and_the_poles_are_no_border(spark):
    places = [
        (D("0.1"), D("179.9"), D("10.00")), (D("0.1"), D("-179.9"), D("20.01")), (D("0"), D("180"), None),
        (D("89.9"), D("0"), D("0.00")), (D("89.9"), D("180"), D("3.00")), (D("-90"), D("7"), D("4.00")), (None, D("7"), D("4.00")),
    ]
    assert nearby(spark, places) == {
        0: (2, D("20.01")), 1: (2, D("10.00")), 2: (2, D("15.01")), 3: (1, D("3.00")), 4: (1, D("0.00")), 5: (0, None),
    }


def test_every_two_places_are_judged_by_their_distance(spark):
    draw = random.Random(3)
    places = [(D(f"{draw.gauss(47, 0.8):.6f}"), D(f"{draw.gauss(8, 1.2):.6f}"), D(draw.randrange(9000)) / 100) for _ in range(300)]

    def km(a, b):
        (la, lo), (ma, mo) = ([math.radians(x) for x in p[:2]] for p in (a, b))
        return 6371 * math.acos(min(1, math.sin(la) * math.sin(ma) + math.cos(la) * math.cos(ma) * math.cos(lo - mo)))

    want = {i: sum(km(a, b) <= 100 for b in places) - 1 for i, a in enumerate(places)}
    # cells within reach as a whole, cells larger than that, and cells cut into halves a few times
    for options in ({"cell_km": 5.0}, {"cell_km": 90.0}, {"cell_km": 90.0, "compared": 200}):
        assert {k: n for k, (n, _) in nearby(spark, places, **options).items()} == want


def test_crowded_places_at_the_edge_of_the_reach(spark):
    """Many properties at one point each, about 100 km apart: cut to the smallest cells, then compared."""
    near, far = D("0.899321"), D("0.899322")  # 99.99994 and 100.00005 km north of the first place
    places = [(D(0), D(0), D("1.00"))] * 12 + [(near, D(0), D("4.00"))] * 7 + [(far, D(0), D("9.00"))] * 5
    found = nearby(spark, places, compared=3)
    assert [found[i] for i in (0, 12, 19)] == [(11 + 7, D("2.17")), (12 + 6 + 5, D("3.52")), (7 + 4, D("5.82"))]


def test_shared_guests_are_counted_though_each_listing_leaves_out_its_busiest(spark):
    draw = random.Random(5)
    visits = {(0, n) for n in range(40)} | {(1, n) for n in range(0, 40, 2)}  # two agencies among the guests
    visits |= {(draw.randrange(2, 30), draw.randrange(40)) for _ in range(150)}
    guests = {n: {g for g, m in visits if m == n} for n in range(40)}
    want = {(a, b): len(guests[a] & guests[b]) for a in guests for b in guests if a < b and len(guests[a] & guests[b]) > 1}
    pairs = neighbours.listings_sharing_guests(spark.createDataFrame(sorted(visits), "guest_id long, listing_id long")).collect()
    assert {(r.a.listing_id, r.b.listing_id): r.shared_guests for r in pairs} == want
    assert all(r[side].guests == len(guests[r[side].listing_id]) for r in pairs for side in "ab")


def test_the_closest_listings_are_found_whether_or_not_agencies_form_pairs(spark):
    draw = random.Random(7)
    visits = {(0, n) for n in range(60)} | {(1, n) for n in range(0, 60, 2)}  # two agencies among the guests
    visits |= {(draw.randrange(2, 40), draw.randrange(60)) for _ in range(260)}
    guests = {n: {g for g, m in visits if m == n} for n in range(60)}
    want = {}
    for a in guests:
        shared = {b: len(guests[a] & guests[b]) for b in guests if b % 3 and b != a}
        found = sorted((-n / len(guests[a] | guests[b]), b, n) for b, n in shared.items() if n > 1)[:4]
        want |= {(a, rank): (b, n, -score) for rank, (score, b, n) in enumerate(found, 1)}
    rows = spark.createDataFrame(sorted(visits), "guest_id long, listing_id long")
    others = spark.createDataFrame([(n,) for n in guests if n % 3], "listing_id long")
    for crowd in (20, 1000):
        closest = neighbours.closest_listings(rows, lambda n, a, b: n / (a + b - n), 4, others, crowd).collect()
        assert {(r.listing_id, r.rank): (r.other, r.shared_guests, r.alike) for r in closest} == want
