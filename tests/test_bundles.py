"""Amenities offered together, against counting every set."""

from __future__ import annotations

import collections
import itertools
import math

import pytest

from staybase.operators.bundles import amenity_bundles


@pytest.mark.parametrize("share", [0.1, 0.35])
def test_bundles_equal_counting_every_set(spark, share):
    offers = {i: {k for k in range(7) if (i * (k + 3) + k) % 5 < 2} for i in range(30)}
    offers[30] = set()
    names = {**{k: f"amenity {k}" for k in range(7)}, 7: "amenity 0"}  # two of one name
    links = [(i, k) for i, ks in offers.items() for k in ks] + [(0, 7), (1, 7), (0, 7), (99, 1), (2, None), (3, 50)]
    offers[0].add(0), offers[1].add(0)
    listing = [(i, "Inactive" if i % 10 == 9 else "Available") for i in offers]
    t = {
        "listing": spark.createDataFrame(listing, "listing_id long, availability_status string"),
        "listing_amenity": spark.createDataFrame(links, "listing_id long, amenity_id long"),
        "amenity": spark.createDataFrame(list(names.items()), "amenity_id long, amenity_name string"),
    }
    active = [{names[k] for k in offers[i]} for i, status in listing if status == "Available"]
    counts = collections.Counter(s for held in active for n in range(1, 8) for s in itertools.combinations(sorted(held), n))
    want = {s: n for s, n in counts.items() if len(s) > 1 and n >= share * len(active)}
    found = amenity_bundles(t, share).collect()
    assert {tuple(r["amenities"]): r["listings"] for r in found} == want and want
    for r in found:
        by_chance = math.prod(counts[(name,)] / len(active) for name in r["amenities"])
        assert r["size"] == len(r["amenities"]) and math.isclose(r["lift"], r["listings"] / len(active) / by_chance)
