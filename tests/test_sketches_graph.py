"""Approximate aggregates within their stated bounds; components against union-find."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staybase.operators import components, sketches
from staybase.sources.specs import SPECS
from staybase.sources.tables import load_tables
from tests.conftest import data_dir


def test_distinct_guest_estimates_within_bounds(spark):
    t = load_tables(spark, data_dir("sf0.01"), ["booking"])
    exact = (
        t["booking"].where(F.col("guest_id").isNotNull()).groupBy("listing_id")
        .agg(F.countDistinct("guest_id").alias("exact"))
    )
    rows = exact.join(sketches.approx_distinct_guests(t), "listing_id", "full").collect()
    assert all(r["exact"] is not None and r["guests_estimate"] is not None for r in rows)
    for r in rows:
        e, g = r["exact"], r["guests_estimate"]
        assert abs(g - e) <= 0.15 * e
        if e <= 100:
            assert abs(g - e) <= 1
    within = sum(abs(r["guests_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert within >= 0.99 * len(rows)


def test_price_quantiles_within_rank_bounds(spark):
    t = load_tables(spark, data_dir("sf0.01"), ["listing", "property"])
    got = {r["city"]: r for r in sketches.approx_city_price_quantiles(t).collect()}
    prices = (
        t["listing"].where(F.col("price_per_night").isNotNull())
        .join(t["property"], "property_id")
        .groupBy("city")
        .agg(F.sort_array(F.collect_list(F.col("price_per_night").cast("double"))).alias("p"))
        .collect()
    )
    for r in prices:
        p, n = r["p"], len(r["p"])
        g = got[r["city"]]
        assert g["listings"] == n
        for value, q in ((g["median_price"], 0.5), (g["p90_price"], 0.9)):
            lo, hi = p.index(value) + 1, n - p[::-1].index(value)
            target, slack = q * n, 0.01 * n + 1
            assert lo <= target + slack and hi >= target - slack


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, l in edges:
        a, b = find(("guest", g)), find(("listing", l))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    label = {}
    for members in groups.values():
        smallest = min(n[1] for n in members if n[0] == "listing")
        for n in members:
            label[n] = smallest
    return label


def test_components_match_union_find(spark):
    t = load_tables(spark, data_dir("sf0.01"), ["booking"])
    edges = [(r[0], r[1]) for r in components.booking_edges(t).collect()]
    want = _union_find(edges)
    got = {(r["node_kind"], r["node_id"]): r["component_id"] for r in components.guest_listing_components(t).collect()}
    assert got == want


@pytest.mark.parametrize("smallest_first", [False, True])
def test_components_on_a_long_chain(spark, monkeypatch, smallest_first):
    # made-up bookings forming one chain: each guest books two listings in turn, ids descending
    n = 120
    chain = [1000 - i for i in range(n + 1)]
    if smallest_first:  # so that the smallest id has to reach the far end against the order of all others
        chain = [1000 - n, *chain[:-1]]
    day = dt.date(2026, 1, 1)
    rows = []
    for i in range(n):
        for listing in chain[i : i + 2]:
            rows.append((len(rows), 5000 + i, listing, day, day, None, 1, "Confirmed", None, None))
    rounds, step = [], components.next_labels
    monkeypatch.setattr(components, "next_labels", lambda *args: rounds.append(1) or step(*args))
    t = {"booking": spark.createDataFrame(rows, SPECS["booking"].struct)}
    got = {(r["node_kind"], r["node_id"]): r["component_id"] for r in components.guest_listing_components(t).collect()}
    edges = [(r[1], r[2]) for r in rows]
    assert got == _union_find(edges)
    assert set(got.values()) == {1000 - n}
    assert len(rounds) <= 9
