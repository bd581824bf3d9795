"""Physical plans: no Cartesian products or Python evaluation; pushdown reaches the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from staybase.plans import jobs
from tests.conftest import data_dir

BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

PLAIN_JOBS = [
    "active_listings_with_ratings", "top_rated_listings", "host_revenue", "listing_occupancy",
    "guest_cancellations", "amenity_popularity", "monthly_booking_trend", "city_average_price",
    "payment_status_breakdown", "unreviewed_stays", "best_value_listings", "listing_review_stats",
    "guest_booking_history", "host_portfolio", "overlapping_stays", "monthly_occupancy",
    "city_price_percentiles", "amenity_pairs", "repeat_guests", "payment_reconciliation",
    "available_listing_search", "revenue_rollup", "guest_cohort_retention", "approx_distinct_guests",
    "approx_top_listings", "check_foreign_keys", "check_unique", "check_primary_key",
    "delete_preview", "delete_blockers",
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_cartesian_or_python(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [n for n in BAD_NODES if n in text]


def test_top_k_avoids_a_full_sort(spark):
    assert "TakeOrderedAndProject" in plan(jobs.top_rated_listings(spark, data_dir("sf0.001")))


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(jobs.unreviewed_stays(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(booking_status), EqualTo(booking_status,Completed)" in text
    booking_scan = [line for line in text.splitlines() if "ReadSchema: struct<booking_id" in line]
    assert booking_scan and "total_amount" not in booking_scan[0]


def test_reports_are_compiled_to_whole_stage_code(spark):
    # adaptive execution adds code generation per stage at run time; the static plan shows it directly
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.host_revenue(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert "codegen id" in text
    assert "BatchEvalPython" not in text


@pytest.mark.parametrize("name", ["payment_reconciliation", "multi_payment_bookings", "review_mismatches"])
def test_each_table_is_shuffled_once(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert len([line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning")]) <= 2
