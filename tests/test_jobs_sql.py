"""Whole jobs, as run over a store folder, against the SQL that states their results."""

from __future__ import annotations

import pytest

from staybase.operators import (
    access_sql,
    availability_sql,
    changes_sql,
    insights_sql,
    marts_sql,
    neighbours_sql,
    rebooking_sql,
    timing_sql,
)
from staybase.plans import jobs, store_sql
from staybase.streaming import reports_sql as stream_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "visible_bookings": access_sql.VISIBLE_BOOKINGS,
    "weekend_availability": availability_sql.WEEKEND_AVAILABILITY,
    "rebooking_offers": rebooking_sql.REBOOKING_OFFERS,
    "cancellation_timing": timing_sql.CANCELLATION_TIMING,
    "listing_versions": store_sql.LISTING_VERSIONS,
    "stream_booking_bursts": stream_sql.STREAM_BOOKING_BURSTS,
    "booking_mart": marts_sql.BOOKING_MART,
    "similar_listings": neighbours_sql.SIMILAR_LISTINGS,
    "nearby_price_comparison": neighbours_sql.NEARBY_PRICE_COMPARISON,
    "stay_price_at_booking": insights_sql.STAY_PRICE_AT_BOOKING,
    "release_booked_listings": changes_sql.RELEASE_BOOKED_LISTINGS,
    "personal_data_erasure": changes_sql.PERSONAL_DATA_ERASURE,
    "listing_price_changes": store_sql.LISTING_PRICE_CHANGES,
    "listing_revpar": insights_sql.LISTING_REVPAR,
    "mark_listings_booked": changes_sql.MARK_LISTINGS_BOOKED,
    "delete_preview": changes_sql.DELETE_PREVIEW,
    "delete_blockers": changes_sql.DELETE_BLOCKERS,
    "host_offboarding": changes_sql.HOST_OFFBOARDING,
    "stream_listing_review_stats": stream_sql.STREAM_LISTING_REVIEW_STATS,
    "stream_city_daily_bookings": stream_sql.STREAM_CITY_DAILY_BOOKINGS,
    "stream_listings_booked": stream_sql.STREAM_LISTINGS_BOOKED,
    "booking_stream_ingest": stream_sql.BOOKING_STREAM_INGEST,
    "typed_load": store_sql.TYPED_LOAD,
    "booking_dedup_snapshot": store_sql.BOOKING_DEDUP_SNAPSHOT,
    "approx_top_listings": store_sql.APPROX_TOP_LISTINGS,
    "validated_append": store_sql.VALIDATED_APPEND,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf, name):
    root = data_dir(sf)
    got = getattr(jobs, name)(spark, root)
    assert_same(got, duck(root, CASES[name]))


@pytest.mark.parametrize("streamed", ["monthly_booking_trend", "host_revenue", "payment_status"])
def test_streamed_report_equals_the_batch_report(spark, streamed):
    root = data_dir("odd")
    batch = {"payment_status": "payment_status_breakdown"}.get(streamed, streamed)
    want = getattr(jobs, batch)(spark, root)
    got = getattr(jobs, f"stream_{streamed}")(spark, root).select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
