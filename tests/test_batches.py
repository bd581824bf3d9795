"""Batch preparation: defaults, by-name append, coercion; and exact two-place rounding."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staybase.functions.exprs import ratio2
from staybase.sources import batches
from staybase.sources.specs import SPECS

NOW = dt.datetime(2026, 7, 1)


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame(
        [(1, 5, None, dt.date(2026, 1, 1), dt.date(2026, 1, 2))],
        "booking_id bigint, guest_id bigint, listing_id bigint, check_in_date date, check_out_date date",
    )
    row = batches.apply_defaults(batch, SPECS["booking"], NOW).first()
    assert row["booking_status"] == "Confirmed" and row["booking_date"] == NOW
    assert row["listing_id"] is None  # an explicit NULL stays NULL
    assert row["total_amount"] is None and row["admin_id"] is None


def test_append_matches_columns_by_name(spark):
    table = spark.createDataFrame([(1, "a")], "user_id bigint, role string")
    batch = spark.createDataFrame([("b", 2)], "role string, user_id bigint")
    assert [tuple(r) for r in batches.append_rows(table, batch).collect()] == [(1, "a"), (2, "b")]


def test_coercion_flags_bad_values(spark):
    cols = SPECS["booking"].column_names
    good = ["1", "2", "3", "2026-01-01", "2026-01-05", "2026-01-01 10:00:00.000000", "2", "Pending", "12.345", None]
    bad = ["x", "2", "3", "2026-13-01", "2026-01-05", "nope", "2.5", "P" * 21, "123456789.00", "4"]
    df = spark.createDataFrame([good, bad], ", ".join(f"{c} string" for c in cols))
    rows = batches.coerce_types(df, SPECS["booking"]).collect()
    assert rows[0]["bad_columns"] == [] and rows[0]["total_amount"] == Decimal("12.35")
    assert rows[1]["bad_columns"] == sorted(
        ["booking_id", "check_in_date", "booking_date", "no_of_guests", "booking_status", "total_amount"]
    )
    assert rows[1]["booking_id"] is None and rows[1]["admin_id"] == 4


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_ratio2_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio2(F.col("n"), F.col("d"))).collect()]
    for (n, d), g in zip(pairs, got):
        q = abs(Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == (q if n >= 0 else -q)


def test_text_that_only_begins_like_a_date_is_flagged(spark):
    from staybase.sources.batches import coerce_types
    from staybase.sources.specs import SPECS

    # deliberately malformed texts, and one good row
    rows = [("2026-01-01 junk", "2026-01-01 10:00:00+05:00"), ("2026", "2026-01-01"), ("2026-01-01", "2026-01-01 10:00:00.5")]
    batch = spark.createDataFrame(rows, "check_in_date string, booking_date string")
    got = [r["bad_columns"] for r in coerce_types(batch, SPECS["booking"]).collect()]
    assert got == [["booking_date", "check_in_date"], ["booking_date", "check_in_date"], []]
