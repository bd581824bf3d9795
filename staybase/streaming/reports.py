"""Reports kept current as bookings, reviews and payments arrive.

Each job reads a table's arriving files as a stream, keeps checkpointed
state keyed by the stream's own natural key and publishes, after every
trigger, the same result the batch report gives over all rows seen so far.
State is keyed by listing where the report needs dimension tables, so the
joins to property, host and users run on the small aggregate, not per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybase.functions.exprs import is_earning, month_start_ts, ratio2
from staybase.operators.reports import host_revenue_from_listing_totals
from staybase.sources.tables import Tables
from staybase.streaming.feeds import AggregateFeed, stream_source


def _count() -> F.Column:
    return F.count(F.lit(1))


def stream_monthly_booking_trend(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Monthly earning bookings and revenue over every booking streamed so far."""
    feed = AggregateFeed(
        spark,
        root,
        dedup_keys=["booking_id"],
        group_keys=["month"],
        aggs=[_count().alias("bookings"), F.sum("total_amount").alias("revenue")],
        prepare=lambda s: s.where(is_earning()).select(
            "booking_id", month_start_ts(F.col("booking_date")).alias("month"), "total_amount"
        ),
    )
    feed.run(stream_source(spark, "booking", source))
    return feed.current().select(
        "month",
        F.col("bookings").cast("bigint").alias("bookings"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def stream_host_revenue(spark: SparkSession, t: Tables, source: str, root: str) -> DataFrame:
    """Per-host earning bookings and revenue over every booking streamed so far."""
    feed = AggregateFeed(
        spark,
        root,
        dedup_keys=["booking_id"],
        group_keys=["listing_id"],
        aggs=[_count().alias("n"), F.sum("total_amount").alias("amount")],
        prepare=lambda s: s.where(is_earning()).select("booking_id", "listing_id", "total_amount"),
    )
    feed.run(stream_source(spark, "booking", source))
    return host_revenue_from_listing_totals(t, feed.current())


def stream_listing_review_stats(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Per-listing review count and mean rating over every review streamed so far."""
    feed = AggregateFeed(
        spark,
        root,
        dedup_keys=["review_id"],
        group_keys=["listing_id"],
        aggs=[_count().alias("review_count"), F.count("rating").alias("rated"), F.sum("rating").alias("s")],
        prepare=lambda s: s.select("review_id", "listing_id", "rating"),
    )
    feed.run(stream_source(spark, "review", source))
    return feed.current().select(
        "listing_id",
        F.col("review_count").cast("bigint").alias("review_count"),
        ratio2(F.col("s"), F.col("rated")).alias("avg_rating"),
    )


def stream_payment_status(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Payment count and amount per status over every payment streamed so far."""
    feed = AggregateFeed(
        spark,
        root,
        dedup_keys=["payment_id"],
        group_keys=["payment_status"],
        aggs=[_count().alias("payment_count"), F.sum("amount").alias("total_amount")],
        prepare=lambda s: s.select("payment_id", "payment_status", "amount"),
    )
    feed.run(stream_source(spark, "payment", source))
    return feed.current().select(
        "payment_status",
        F.col("payment_count").cast("bigint").alias("payment_count"),
        F.col("total_amount").cast("decimal(20,2)").alias("total_amount"),
    )


def stream_city_daily_bookings(spark: SparkSession, t: Tables, source: str, root: str) -> DataFrame:
    """Bookings made per city and day over every booking streamed so far, late ones included."""
    feed = AggregateFeed(
        spark,
        root,
        dedup_keys=["booking_id"],
        group_keys=["listing_id", "day"],
        aggs=[_count().alias("n"), F.count(F.when(F.col("booking_status") == "Confirmed", 1)).alias("c")],
        prepare=lambda s: s.select(
            "booking_id", "listing_id", F.col("booking_date").cast("date").alias("day"), "booking_status"
        ),
    )
    feed.run(stream_source(spark, "booking", source))
    cities = t["listing"].select("listing_id", "property_id").join(
        t["property"].select("property_id", "city"), "property_id"
    )
    return (
        feed.current()
        .join(cities, "listing_id")
        .groupBy("city", "day")
        .agg(F.sum("n").cast("bigint").alias("bookings"), F.sum("c").cast("bigint").alias("confirmed"))
    )


def stream_booking_bursts(spark: SparkSession, source: str, root: str, gap: str = "24 hours", least: int = 3) -> DataFrame:
    """Guests' runs of ``least`` bookings or more, each made within ``gap`` of the one before.

    Runs are session windows over the time of booking, of any status. They are kept open for
    good, so a late booking still joins the run it belongs to, or two runs into one.
    """
    feed = AggregateFeed(
        spark,
        root,
        dedup_keys=["booking_id"],
        group_keys=["guest_id", F.session_window("booking_date", gap)],
        aggs=[
            F.min("booking_date").alias("first_booking"),
            F.max("booking_date").alias("last_booking"),
            _count().alias("bookings"),
            F.size(F.collect_set("listing_id")).cast("bigint").alias("listings"),
            F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
        ],
        prepare=lambda s: s.where("guest_id is not null").select("booking_id", "guest_id", "booking_date", "listing_id", "total_amount"),
        whole=True,
    )
    feed.run(stream_source(spark, "booking", source))
    return feed.current().where(F.col("bookings") >= least).drop("session_window")
