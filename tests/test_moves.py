"""Double bookings resolved ahead, against going through the stays one by one."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from staybase.operators.moves import apply_moves, double_booking_moves
from staybase.sources.specs import SPECS

TODAY = dt.date(2026, 7, 1)
BOOKING = "booking_id long, guest_id long, listing_id long, check_in_date date, check_out_date date, booking_date timestamp_ntz, no_of_guests int, booking_status string"
LISTING = "listing_id long, property_id long, availability_status string, max_guests int"


def one_by_one(bookings, listings):
    """What each stay left over moves to, and where all confirmed stays end up."""
    kept, places = collections.defaultdict(list), {x[0]: x for x in listings}
    free = lambda listing, b: all(b[4] <= start or end <= b[3] for start, end in kept[listing])
    stays = sorted((b for b in set(bookings) if b[7] == "Confirmed" and b[4] > max(b[3], TODAY)), key=lambda b: (b[5], b[0]))
    left, moved = [], {}
    for b in [b for b in stays if b[3] < TODAY] + [b for b in stays if b[3] >= TODAY]:
        if b[3] < TODAY or free(b[2], b):
            kept[b[2]].append((b[3], b[4]))
        else:
            left.append(b)
    for b in left:
        home = places.get(b[2], (None, None))[1]
        fits = [
            x[0] for x in sorted(places.values())
            if home is not None and x[1] == home and x[2] in ("Available", "Booked") and None not in (x[3], b[6]) and x[3] >= b[6] and free(x[0], b)
        ]
        moved[b[0]] = (b[2], fits[0] if fits else None)
        if fits:
            kept[fits[0]].append((b[3], b[4]))
    return moved


@pytest.mark.parametrize("seed", [1, 2])
def test_moves_equal_going_through_the_stays_one_by_one(spark, seed):
    rng, bookings = random.Random(seed), []
    listings = [(i, i // 4, rng.choice(["Available", "Booked", "Inactive"]), rng.choice([2, 4, None])) for i in range(12)]
    for i in range(150):
        start = TODAY + dt.timedelta(days=rng.randint(-3, 25))
        listing = rng.choice([0, 0, 0, *range(13)])  # one is busy and one unknown
        made = dt.datetime(2026, 6, rng.randint(1, 5))
        status = rng.choice(["Confirmed"] * 5 + ["confirmed", None])
        bookings.append((i, 1, listing, start, start + dt.timedelta(days=rng.randint(-1, 6)), made, rng.choice([1, 3, None]), status))
    bookings += bookings[:5]
    t = {"booking": spark.createDataFrame(bookings, BOOKING), "listing": spark.createDataFrame(listings, LISTING)}
    moves = double_booking_moves(t, TODAY).checkpoint()
    want = one_by_one(bookings, listings)
    assert {r["booking_id"]: (r["listing_id"], r["new_listing_id"]) for r in moves.collect()} == want
    assert any(new is not None for _, new in want.values()) and len(want) > 20

    after = apply_moves(t["booking"], moves)
    assert after.columns == t["booking"].columns
    new = lambda b: b[:2] + (want.get(b[0], (0, None))[1] if want.get(b[0], (0, None))[1] is not None else b[2],) + b[3:]
    assert sorted(map(tuple, after.collect()), key=repr) == sorted(map(new, bookings), key=repr)


def test_nothing_to_move(spark):
    t = {n: spark.createDataFrame([], SPECS[n].struct) for n in ("booking", "listing")}
    assert double_booking_moves(t, TODAY).count() == 0
