"""The wide booking table that analysts query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybase.functions.exprs import ratio2
from staybase.functions.joins import spread_join
from staybase.sources.tables import Tables, facts


def _amount_of(status: str) -> Column:
    paid = F.sum(F.when(F.col("payment_status") == status, F.col("amount")))
    return F.coalesce(paid, F.lit(0)).cast("decimal(20,2)")


def booking_mart(t: Tables) -> DataFrame:
    """Every distinct booking with its guest, listing, host, payments, reviews and cancellations.

    A missing guest, listing, property or user leaves its columns NULL. Payments,
    reviews and cancellations are summed by booking and dealt out by booking once;
    names and places join last, spread over a busy listing's or guest's bookings.
    """
    booking = facts(
        t,
        "booking",
        ["booking_id", "guest_id", "listing_id", "check_in_date", "check_out_date", "booking_date", "booking_status", "total_amount"],
        by="booking_id",
    )
    payments = (
        facts(t, "payment", ["payment_id", "booking_id", "amount", "payment_status"], by="booking_id")
        .groupBy("booking_id")
        .agg(_amount_of("Completed").alias("paid"), _amount_of("Refunded").alias("refunded"))
    )
    reviews = (
        facts(t, "review", ["review_id", "booking_id", "rating"], by="booking_id")
        .groupBy("booking_id")
        .agg(F.count("*").alias("review_count"), ratio2(F.sum("rating"), F.count("rating")).alias("avg_rating"))
    )
    cancelled = (
        facts(t, "cancellation", ["cancellation_id", "booking_id"], by="booking_id")
        .groupBy("booking_id")
        .agg(F.count("*").alias("cancellations"))
    )
    users = facts(t, "users", ["user_id", "full_name"])
    hosts = users.select(F.col("user_id").alias("host_id"), F.col("full_name").alias("host_name"))
    guests = users.select(F.col("user_id").alias("guest_id"), F.col("full_name").alias("guest_name"))
    places = (
        facts(t, "listing", ["listing_id", "property_id"])
        .join(facts(t, "property", ["property_id", "host_id", "city", "country"]), "property_id", "left")
        .join(hosts, "host_id", "left")
    )
    wide = booking.join(payments, "booking_id", "left").join(reviews, "booking_id", "left").join(cancelled, "booking_id", "left")
    wide = spread_join(wide, places, ["listing_id"], ["booking_id"], "left")
    wide = spread_join(wide, guests, ["guest_id"], ["booking_id"], "left")
    none = F.lit(0).cast("decimal(20,2)")
    return wide.select(
        *booking.columns,
        "guest_name", "property_id", "host_id", "host_name", "city", "country",
        F.coalesce("paid", none).alias("paid"),
        F.coalesce("refunded", none).alias("refunded"),
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        "avg_rating",
        F.coalesce("cancellations", F.lit(0)).alias("cancellations"),
    )
