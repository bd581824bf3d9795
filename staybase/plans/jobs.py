"""Whole jobs over a store folder: each is a function of (spark, root).

``root`` holds one Parquet snapshot per table (``<root>/<table>.parquet``).
Every job reads the tables it needs under their declared schemas and returns
a DataFrame; jobs that produce tables write them below a fresh folder of the
session's shared work root (``spark.checkpoint.dir``) and return what they
read back. "Today" is 2026-07-01, the day the stores were taken; cut-offs
for new rows are stated beside each job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybase.functions.exprs import month_start, timestamp_ntz
from staybase.operators import (
    access,
    availability,
    bundles,
    changes,
    components,
    forecast,
    insights,
    integrity,
    marts,
    models,
    moves,
    neighbours,
    rebooking,
    recommendations,
    reports,
    sketches,
    stays,
    timing,
)
from staybase.plans import store, versions
from staybase.sources.specs import SPECS, TABLE_NAMES
from staybase.sources.tables import (
    fresh_folder,
    load_table,
    load_store,
    register_views,
    table_path,
    write_store,
    write_table,
)
from staybase.streaming import feeds
from staybase.streaming import reports as stream_reports

TODAY = dt.date(2026, 7, 1)
NOW = dt.datetime(2026, 7, 1)
LEARN_BEFORE = dt.date(2026, 1, 1)
NEW_SINCE = dt.datetime(2026, 6, 1)
PRICE_HISTORY = "listing_id bigint, price_per_night decimal(10,2), valid_from timestamp_ntz"


def _t(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    return load_store(spark, root, names)


def _write_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


# --- read model and reports -------------------------------------------------


def active_listings_with_ratings(spark, root):
    return reports.active_listings_with_ratings(_t(spark, root, ["listing", "property", "host", "users", "review"]))


def top_rated_listings(spark, root):
    return reports.top_rated_listings(_t(spark, root, ["listing", "property", "review"]))


def host_revenue(spark, root):
    return reports.host_revenue(_t(spark, root, ["host", "users", "property", "listing", "booking"]))


def listing_occupancy(spark, root):
    return reports.listing_occupancy(_t(spark, root, ["listing", "property", "booking"]), as_of=TODAY)


def guest_cancellations(spark, root):
    return reports.guest_cancellations(_t(spark, root, ["cancellation", "guest", "users"]))


def amenity_popularity(spark, root):
    return reports.amenity_popularity(_t(spark, root, ["amenity", "listing_amenity", "listing"]))


def monthly_booking_trend(spark, root):
    return reports.monthly_booking_trend(_t(spark, root, ["booking"]))


def city_average_price(spark, root):
    return reports.city_average_price(_t(spark, root, ["property", "listing"]))


def payment_status_breakdown(spark, root):
    return reports.payment_status_breakdown(_t(spark, root, ["payment"]))


def unreviewed_stays(spark, root):
    return reports.unreviewed_stays(_t(spark, root, ["booking", "guest", "users", "review"]))


def best_value_listings(spark, root):
    return reports.best_value_listings(_t(spark, root, ["listing", "property", "host", "users", "review"]))


# --- further reports ----------------------------------------------------------


def listing_review_stats(spark, root):
    return insights.listing_review_stats(_t(spark, root, ["listing", "review"]))


def guest_booking_history(spark, root):
    return insights.guest_booking_history(_t(spark, root, ["guest", "booking", "cancellation"]))


def host_portfolio(spark, root):
    return insights.host_portfolio(_t(spark, root, ["host", "property", "listing", "booking", "review"]))


def host_monthly_revenue(spark, root):
    return insights.host_monthly_revenue(_t(spark, root, ["property", "listing", "booking"]))


def city_monthly_revenue(spark, root):
    return insights.city_monthly_revenue(_t(spark, root, ["property", "listing", "booking"]))


def overlapping_stays(spark, root):
    return stays.overlapping_stays(_t(spark, root, ["booking"]))


def listing_night_calendar(spark, root):
    return stays.listing_night_calendar(_t(spark, root, ["booking"]))


def monthly_occupancy(spark, root):
    return stays.monthly_occupancy(_t(spark, root, ["listing", "booking"]))


def listing_revpar(spark, root):
    return stays.listing_revpar(_t(spark, root, ["listing", "booking"]))


def listing_price_changes(spark, root):
    """Prices of the folder's ``listing`` against those of its older snapshot ``listing_previous``."""
    before, after = (load_table(spark, SPECS["listing"], table_path(root, n)) for n in ("listing_previous", "listing"))
    return stays.listing_price_changes(before, after)


def stay_price_at_booking(spark, root):
    """Stays priced from the folder's ``listing_price_history``."""
    prices = spark.read.schema(PRICE_HISTORY).parquet(table_path(root, "listing_price_history"))
    return stays.stay_price_at_booking(_t(spark, root, ["booking"]), prices)


def similar_listings(spark, root):
    return neighbours.similar_listings(_t(spark, root, ["booking", "listing"]))


def stay_recommendations(spark, root):
    return recommendations.stay_recommendations(_t(spark, root, ["booking", "listing"]), learn_before=LEARN_BEFORE)


def nearby_price_comparison(spark, root):
    return neighbours.nearby_price_comparison(_t(spark, root, ["listing", "property"]))


def booking_mart(spark, root):
    """The wide booking table, written by year of booking and returned as read back."""
    names = ["booking", "users", "listing", "property", "payment", "review", "cancellation"]
    mart, path = marts.booking_mart(_t(spark, root, names)), fresh_folder(spark, "booking_mart")
    mart.withColumn("year", F.year("booking_date")).write.partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(*mart.columns)


def cancellation_rates(spark, root):
    return insights.cancellation_rates(_t(spark, root, ["property", "listing", "booking"]))


def host_refund_totals(spark, root):
    return insights.host_refund_totals(_t(spark, root, ["cancellation", "booking", "listing", "property"]))


def guest_review_reminders(spark, root):
    return insights.guest_review_reminders(_t(spark, root, ["booking", "guest", "users", "review"]))


def rating_histogram(spark, root):
    return insights.rating_histogram(_t(spark, root, ["review"]))


def city_price_percentiles(spark, root):
    return insights.city_price_percentiles(_t(spark, root, ["listing", "property"]))


def top_amenities_by_city(spark, root):
    return insights.top_amenities_by_city(_t(spark, root, ["amenity", "listing_amenity", "listing", "property"]))


def amenity_pairs(spark, root):
    return insights.amenity_pairs(_t(spark, root, ["amenity", "listing_amenity", "listing"]))


def lead_time_histogram(spark, root):
    return insights.lead_time_histogram(_t(spark, root, ["booking"]))


def stay_length_histogram(spark, root):
    return insights.stay_length_histogram(_t(spark, root, ["booking"]))


def repeat_guests(spark, root):
    return insights.repeat_guests(_t(spark, root, ["booking", "listing", "property"]))


def host_rating_gap(spark, root):
    return insights.host_rating_gap(_t(spark, root, ["host", "property", "listing", "review"]))


def multi_payment_bookings(spark, root):
    return insights.multi_payment_bookings(_t(spark, root, ["payment", "booking"]))


def host_payouts(spark, root):
    return insights.host_payouts(_t(spark, root, ["payment", "booking", "listing", "property"]))


def payment_reconciliation(spark, root):
    return insights.payment_reconciliation(_t(spark, root, ["booking", "payment"]))


def available_listing_search(spark, root):
    return insights.available_listing_search(_t(spark, root, ["listing", "property", "booking"]))


def suspended_host_listings(spark, root):
    return insights.suspended_host_listings(_t(spark, root, ["listing", "property", "users"]))


def admin_approvals(spark, root):
    return insights.admin_approvals(_t(spark, root, ["booking", "admins"]))


def stale_listings(spark, root):
    return insights.stale_listings(_t(spark, root, ["listing", "booking"]), as_of=TODAY)


def revenue_rollup(spark, root):
    return insights.revenue_rollup(_t(spark, root, ["booking", "listing", "property"]))


def monthly_rating_trend(spark, root):
    return insights.monthly_rating_trend(_t(spark, root, ["review"]))


def duplicate_accounts(spark, root):
    return insights.duplicate_accounts(_t(spark, root, ["users"]))


def review_mismatches(spark, root):
    return insights.review_mismatches(_t(spark, root, ["review", "booking"]))


def over_capacity_bookings(spark, root):
    return insights.over_capacity_bookings(_t(spark, root, ["booking", "listing"]))


def booking_status_mix(spark, root):
    return insights.booking_status_mix(_t(spark, root, ["booking"]))


def payment_method_mix(spark, root):
    return insights.payment_method_mix(_t(spark, root, ["payment"]))


def guest_cohort_retention(spark, root):
    return insights.guest_cohort_retention(_t(spark, root, ["booking"]))


def visible_bookings(spark, root):
    return access.visible_bookings(_t(spark, root, ["users", "guest", "host", "admins", "property", "listing", "booking"]))


def cancellation_timing(spark, root):
    return timing.cancellation_timing(_t(spark, root, ["booking", "cancellation"]), as_of=TODAY)


def weekend_availability(spark, root):
    """Free listings per city on the next 13 weekends, from an index of taken nights that is written first."""
    t = _t(spark, root, ["listing", "property", "booking"])
    index = _write_read(spark, availability.availability_index(t), "availability_index")
    return availability.weekend_availability(t, index, TODAY)


def rebooking_offers(spark, root):
    """Other listings for coming stays that fell through, from an index of taken nights that is written first."""
    t = _t(spark, root, ["booking", "cancellation", "listing", "property", "users"])
    index = _write_read(spark, availability.availability_index(t), "availability_index")
    return rebooking.rebooking_offers(t, index, TODAY)


def amenity_bundles(spark, root):
    return bundles.amenity_bundles(_t(spark, root, ["listing", "listing_amenity", "amenity"]))


# --- sketches, graph, models ------------------------------------------------------


def approx_distinct_guests(spark, root):
    return sketches.approx_distinct_guests(_t(spark, root, ["booking"]))


def approx_city_price_quantiles(spark, root):
    return sketches.approx_city_price_quantiles(_t(spark, root, ["listing", "property"]))


def approx_top_listings(spark, root):
    return sketches.approx_top_listings(_t(spark, root, ["booking"]))


def guest_listing_components(spark, root):
    return components.guest_listing_components(_t(spark, root, ["booking"]))


def cancellation_risk_model(spark, root):
    return models.cancellation_risk_model(_t(spark, root, ["booking", "listing", "property"]))


def nightly_price_model(spark, root):
    return models.nightly_price_model(_t(spark, root, ["listing", "property"]))


def city_demand_forecast(spark, root):
    """Stays expected in 2025, from the bookings made before it."""
    return forecast.city_demand_forecast(_t(spark, root, ["booking", "listing", "property"]))


# --- integrity --------------------------------------------------------------------


def check_not_null(spark, root):
    return integrity.check_not_null(_t(spark, root))


def check_primary_key(spark, root):
    return integrity.check_primary_key(_t(spark, root))


def check_unique(spark, root):
    return integrity.check_unique(_t(spark, root, ["users", "payment", "cancellation"]))


def check_enum(spark, root):
    return integrity.check_enum(_t(spark, root, ["users", "host", "listing", "booking", "payment"]))


def check_range(spark, root):
    return integrity.check_range(
        _t(spark, root, ["guest", "host", "admins", "listing", "booking", "payment", "review", "cancellation"])
    )


def check_stay_dates(spark, root):
    return integrity.check_stay_dates(_t(spark, root, ["booking"]))


def check_foreign_keys(spark, root):
    return integrity.check_foreign_keys(_t(spark, root))


def check_text_lengths(spark, root):
    return integrity.check_text_lengths(
        _t(spark, root, ["users", "host", "admins", "property", "listing", "amenity", "booking", "payment"])
    )


def integrity_report(spark, root):
    """All violations, written as a list and returned as read back."""
    return store.write_violations(spark, _t(spark, root), fresh_folder(spark, "integrity_report"))


def validated_append(spark, root):
    """New reviews (review_date on or after 2026-06-01) appended to the others, all or nothing."""
    t = _t(spark, root, ["review", "booking", "guest", "listing"])
    new = F.col("review_date") >= timestamp_ntz(NEW_SINCE)
    store_root = fresh_folder(spark, "validated_append")
    stored = _start_store(spark, t, "review", t["review"].where(~new | F.col("review_date").isNull()), store_root)
    violations, _ = store.validated_append(
        spark, stored, "review", t["review"].where(new), table_path(store_root, "review"), f"{store_root}/work"
    )
    return violations


def _start_store(spark, t, name, rows, store_root):
    """Write the stored part of a table as the store's copy, and use it from there."""
    write_table(rows, table_path(store_root, name))
    stored = dict(t)
    stored[name] = load_table(spark, SPECS[name], table_path(store_root, name))
    return stored


# --- loading and batches ------------------------------------------------------------


def typed_load(spark, root):
    return load_table(spark, SPECS["booking"], table_path(root, "booking"))


def booking_dedup_snapshot(spark, root):
    booking = _t(spark, root, ["booking"])["booking"]
    return _write_read(spark, booking.distinct(), "booking_dedup_snapshot")


def snapshot_write(spark, root):
    t = _t(spark, root, list(store.LAYOUTS))
    return store.snapshot_write(spark, t, fresh_folder(spark, "snapshot_write"))


def sql_over_views(spark, root):
    """Tables and the read model registered by name, then a SQL question over the view."""
    t = _t(spark, root)
    register_views(spark, t, {"active_listings_with_ratings": reports.active_listings_with_ratings(t)})
    return spark.sql(
        """
        SELECT country,
               COUNT(*) AS listings,
               COUNT(CASE WHEN review_count > 0 THEN 1 END) AS reviewed,
               SUM(review_count) AS reviews
        FROM active_listings_with_ratings
        GROUP BY country
        """
    )


def store_build(spark, root):
    return store.store_build(spark, _t(spark, root), fresh_folder(spark, "store_build"))


def quarantine_load(spark, root):
    return store.quarantine_load(spark, _t(spark, root), fresh_folder(spark, "quarantine_load"))


def report_suite(spark, root):
    return store.report_suite(spark, _t(spark, root), fresh_folder(spark, "report_suite"))


def booking_ingest(spark, root):
    """Bookings made since 2026-06-01 appended, as one batch, to the earlier ones."""
    t = _t(spark, root, ["booking", "guest", "listing", "admins"])
    new = F.col("booking_date") >= timestamp_ntz(NEW_SINCE)
    store_root = fresh_folder(spark, "booking_ingest")
    stored = _start_store(spark, t, "booking", t["booking"].where(~new), store_root)
    return store.booking_ingest(spark, stored, t["booking"].where(new), NOW, store_root, f"{store_root}/work")


def batch_sequence_append(spark, root):
    """The bookings of each month of the first half of 2026 appended in turn."""
    t = _t(spark, root, ["booking", "guest", "listing", "admins"])
    start = dt.date(2026, 1, 1)
    booked, out = F.col("booking_date"), fresh_folder(spark, "batch_sequence_append")
    new = t["booking"].where((booked >= timestamp_ntz(start)) & (booked < timestamp_ntz(dt.date(2026, 7, 1))))
    new.withColumn("month", month_start(booked)).write.partitionBy("month").parquet(f"{out}/new")
    by_month = spark.read.schema(SPECS["booking"].struct.add("month", "date")).parquet(f"{out}/new")
    months = [dt.date(2026, m, 1) for m in range(1, 7)]
    batches = [(m, by_month.where(F.col("month") == F.lit(m)).drop("month")) for m in months]
    stored = {**t, "booking": t["booking"].where(booked < timestamp_ntz(start))}
    return store.batch_sequence_append(spark, stored, batches, f"{out}/store")


# --- changes ------------------------------------------------------------------------


def mark_listings_booked(spark, root):
    """Listings marked 'Booked' by the confirmed bookings made since 2026-06-01; snapshot written."""
    t = _t(spark, root, ["listing", "booking"])
    new = t["booking"].where(F.col("booking_date") >= timestamp_ntz(NEW_SINCE))
    marked = _write_read(spark, changes.mark_listings_booked(t["listing"], new), "mark_listings_booked")
    return marked.select("listing_id", "availability_status")


def release_booked_listings(spark, root):
    """Listings with no confirmed stay left today made available again; snapshot written."""
    t = _t(spark, root, ["listing", "booking"])
    released = changes.release_booked_listings(t["listing"], t["booking"], TODAY)
    return _write_read(spark, released, "release_booked_listings").select("listing_id", "availability_status")


def personal_data_erasure(spark, root):
    """New snapshots of the four tables with personal data of users; returns the written users."""
    out = fresh_folder(spark, "personal_data_erasure")
    write_store(changes.erase_personal_data(_t(spark, root, ["users", "guest", "review", "cancellation"])), out)
    return load_table(spark, SPECS["users"], table_path(out, "users"))


def double_booking_moves(spark, root):
    """Stays that must leave their listing and where they go; a booking snapshot with the moves is written."""
    t = _t(spark, root, ["booking", "listing"])
    found = _write_read(spark, moves.double_booking_moves(t, TODAY), "double_booking_moves")
    write_table(moves.apply_moves(t["booking"], found), table_path(fresh_folder(spark, "moved_bookings"), "booking"))
    return found


def listing_versions(spark, root):
    """Dated versions of all listings, from their snapshots of 2026-04-01 and of today."""
    folder = fresh_folder(spark, "listing_versions")
    for name, taken in (("listing_previous", dt.date(2026, 4, 1)), ("listing", TODAY)):
        listing = load_table(spark, SPECS["listing"], table_path(root, name))
        versions.merge_snapshot(listing, taken, folder)
    return versions.versions(listing, folder)


def delete_preview(spark, root):
    t = _t(spark, root)
    return changes.delete_preview(t, changes.doomed_keys(t, {"users": changes.deactivated_users(t)}))


def delete_blockers(spark, root):
    t = _t(spark, root)
    return changes.delete_blockers(t, changes.doomed_keys(t, {"users": changes.deactivated_users(t)}))


def cascade_delete(spark, root):
    """Delete the deactivated users and their descendants, or refuse if anything blocks."""
    t = _t(spark, root)
    doomed = changes.doomed_keys(t, {"users": changes.deactivated_users(t)})
    refused = not changes.delete_blockers(t, doomed).isEmpty()
    before = store.table_sizes(t)
    if refused:
        after = before
    else:
        out = fresh_folder(spark, "cascade_delete")
        new = changes.apply_delete(t, doomed)
        for name in doomed:
            write_table(new[name], table_path(out, name))
        written = {n: (load_table(spark, SPECS[n], table_path(out, n)) if n in doomed else t[n]) for n in t}
        after = store.table_sizes(written)
    return before.join(after.withColumnRenamed("rows", "rows_after"), "table_name").select(
        "table_name",
        F.col("rows").cast("bigint").alias("rows_before"),
        F.col("rows_after").cast("bigint").alias("rows_after"),
        F.lit(refused).alias("refused"),
    )


def host_offboarding(spark, root):
    """Delete each deactivated host user unless surviving rows still reference it."""
    t = _t(spark, root)
    requests = changes.offboarding_requests(t)
    out = fresh_folder(spark, "host_offboarding")
    summary = changes.offboarding_blockers(t, requests).withColumn("deleted", F.col("blockers") == 0)
    summary.write.parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    deleted = summary.where("deleted").select("user_id")
    doomed = changes.doomed_keys(t, {"users": deleted})
    new = changes.apply_delete(t, doomed)
    for name in doomed:
        write_table(new[name], table_path(f"{out}/store", name))
    return summary


# --- streaming ----------------------------------------------------------------------


def _stream_paths(spark: SparkSession, label: str) -> str:
    return fresh_folder(spark, label)


def stream_listings_booked(spark, root):
    t = _t(spark, root, ["listing"])
    work = _stream_paths(spark, "stream_listings_booked")
    marked = feeds.listings_booked(
        spark, t["listing"], feeds.single_file_glob(table_path(root, "booking")), f"{work}/marks", f"{work}/checkpoint"
    )
    return marked.select("listing_id", "availability_status")


def booking_stream_ingest(spark, root):
    work = _stream_paths(spark, "booking_stream_ingest")
    return feeds.land(
        spark, "booking", feeds.single_file_glob(table_path(root, "booking")), f"{work}/booking", f"{work}/checkpoint"
    )


def stream_monthly_booking_trend(spark, root):
    src = feeds.single_file_glob(table_path(root, "booking"))
    return stream_reports.stream_monthly_booking_trend(spark, src, _stream_paths(spark, "stream_monthly_booking_trend"))


def stream_host_revenue(spark, root):
    t = _t(spark, root, ["listing", "property", "host", "users"])
    src = feeds.single_file_glob(table_path(root, "booking"))
    return stream_reports.stream_host_revenue(spark, t, src, _stream_paths(spark, "stream_host_revenue"))


def stream_listing_review_stats(spark, root):
    src = feeds.single_file_glob(table_path(root, "review"))
    return stream_reports.stream_listing_review_stats(spark, src, _stream_paths(spark, "stream_listing_review_stats"))


def stream_payment_status(spark, root):
    src = feeds.single_file_glob(table_path(root, "payment"))
    return stream_reports.stream_payment_status(spark, src, _stream_paths(spark, "stream_payment_status"))


def stream_city_daily_bookings(spark, root):
    t = _t(spark, root, ["listing", "property"])
    src = feeds.single_file_glob(table_path(root, "booking"))
    return stream_reports.stream_city_daily_bookings(spark, t, src, _stream_paths(spark, "stream_city_daily_bookings"))


def stream_booking_bursts(spark, root):
    src = feeds.single_file_glob(table_path(root, "booking"))
    return stream_reports.stream_booking_bursts(spark, src, _stream_paths(spark, "stream_booking_bursts"))
