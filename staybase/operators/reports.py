"""The active-listing read model and the ten marketplace reports.

Each function takes the table mapping ``t`` (name -> DataFrame) and returns a
lazy DataFrame. Facts (bookings, reviews, payments) are reduced to one row
per join key before they meet the dimension tables: the partial aggregation
runs map-side, so a listing holding a large share of all bookings costs one
row per task rather than one task holding all of its rows, and the joins
that follow are between small, unique-keyed inputs.

Stored tables may hold exact repeated rows; every fact is de-duplicated on
the projection the report needs (copies are identical, so this equals
de-duplicating whole rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybase.functions.exprs import (
    is_active,
    is_earning,
    month_start_ts,
    nights,
    ratio2,
)
from staybase.functions.joins import spread_join
from staybase.sources.tables import Tables, facts

AS_OF = dt.date(2026, 7, 1)


def listing_review_counts(t: Tables) -> DataFrame:
    """Per listing: distinct reviews, rated reviews and the rating sum."""
    return (
        facts(t, "review", ["review_id", "listing_id", "rating"])
        .groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count("rating").alias("rated_count"),
            F.sum("rating").alias("rating_sum"),
        )
    )


def mean_rating(rating_sum: str = "rating_sum", rated: str = "rated_count") -> F.Column:
    return ratio2(F.col(rating_sum), F.col(rated), "decimal(12,2)")


def listing_hosts(t: Tables, listing: DataFrame) -> DataFrame:
    """Listings joined to property, host and the host's users row."""
    prop = t["property"].select("property_id", "host_id", "title", "city", "country")
    host = t["host"].select(F.col("user_id").alias("host_id"))
    users = t["users"].select(F.col("user_id").alias("host_id"), F.col("full_name").alias("host_name"))
    return (
        listing.join(prop, "property_id")
        .join(host, "host_id", "left_semi")
        .join(users, "host_id")
    )


def active_listings_with_ratings(t: Tables) -> DataFrame:
    """Every active listing with its property, host name and review statistics.

    A listing is active when its status is exactly 'Available'. Listings
    without reviews stay, with a NULL mean and a count of 0.
    """
    listing = t["listing"].where(is_active()).select(
        "listing_id", "property_id", "price_per_night", "max_guests"
    )
    stats = listing_review_counts(t)
    return (
        listing_hosts(t, listing)
        .join(stats, "listing_id", "left")
        .select(
            "listing_id",
            "title",
            "city",
            "country",
            "price_per_night",
            "max_guests",
            "host_name",
            mean_rating().alias("avg_rating"),
            F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
        )
    )


def top_rated_listings(t: Tables, min_reviews: int = 2, k: int = 5) -> DataFrame:
    """The ``k`` best-rated listings of any status with at least ``min_reviews`` reviews.

    Ranked on the rounded mean (NULL first), then review count, then id.
    """
    stats = listing_review_counts(t).where(F.col("review_count") >= min_reviews)
    listing = t["listing"].select("listing_id", "property_id")
    prop = t["property"].select("property_id", "title", "city")
    return (
        stats.join(listing, "listing_id")
        .join(prop, "property_id")
        .select(
            "listing_id",
            "title",
            "city",
            mean_rating().alias("avg_rating"),
            F.col("review_count").cast("bigint").alias("review_count"),
        )
        .orderBy(
            F.col("avg_rating").desc_nulls_first(),
            F.col("review_count").desc(),
            F.col("listing_id").asc(),
        )
        .limit(k)
    )


def earning_bookings(t: Tables, cols: list[str], where: Column | None = None, by: str | None = None) -> DataFrame:
    """Distinct earning bookings (optionally further filtered) projected on ``cols``.

    ``cols`` must hold booking_id; ``by`` is as for ``facts``.
    """
    return facts(t, "booking", cols, is_earning() if where is None else is_earning() & where, by)


def host_revenue(t: Tables) -> DataFrame:
    """Number and value of earning bookings per host.

    Bookings are summed per listing first; only the per-listing totals are
    joined up through property to host and users.
    """
    per_listing = (
        earning_bookings(t, ["booking_id", "listing_id", "total_amount"])
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    )
    return host_revenue_from_listing_totals(t, per_listing)


def host_revenue_from_listing_totals(t: Tables, per_listing: DataFrame) -> DataFrame:
    """Roll per-listing earning totals (listing_id, n, amount) up to hosts."""
    listing = t["listing"].select("listing_id", "property_id")
    prop = t["property"].select("property_id", "host_id")
    host = t["host"].select(F.col("user_id").alias("host_id"))
    users = t["users"].select(F.col("user_id").alias("host_id"), F.col("full_name").alias("host_name"))
    per_host = (
        per_listing.join(listing, "listing_id")
        .join(prop, "property_id")
        .groupBy("host_id")
        .agg(F.sum("n").alias("total_bookings"), F.sum("amount").alias("total_revenue"))
        .join(host, "host_id", "left_semi")
        .join(users, "host_id")
    )
    return per_host.select(
        "host_name",
        "host_id",
        F.col("total_bookings").cast("bigint").alias("total_bookings"),
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("host_id").asc())


def listing_occupancy(t: Tables, as_of: dt.date | None = AS_OF) -> DataFrame:
    """Booked nights per listing as a percentage of the days since it was listed.

    Idle listings stay with NULL nights and percentage. ``as_of`` stands for
    today; None uses the session's current date.
    """
    today = F.lit(as_of) if as_of is not None else F.current_date()
    booked = (
        earning_bookings(t, ["booking_id", "listing_id", "check_in_date", "check_out_date"])
        .groupBy("listing_id")
        .agg(F.sum(nights()).cast("bigint").alias("nights_booked"))
    )
    listing = t["listing"].select("listing_id", "property_id", "created_at")
    prop = t["property"].select("property_id", "title")
    days = F.greatest(F.datediff(today, F.col("created_at").cast("date")), F.lit(1))
    return (
        listing.join(prop, "property_id")
        .join(booked, "listing_id", "left")
        .select(
            "listing_id",
            "title",
            "nights_booked",
            days.cast("int").alias("days_listed"),
        )
        .withColumn(
            "occupancy_pct",
            ratio2(F.col("nights_booked") * F.lit(100), F.col("days_listed"), "decimal(20,2)"),
        )
        .orderBy(F.col("occupancy_pct").desc_nulls_last(), F.col("listing_id").asc())
    )


def guest_cancellations(t: Tables) -> DataFrame:
    """Cancellations and refunds credited to each guest who cancelled.

    A cancellation counts for ``cancelled_by``; cancellers who are not guests
    (or have no users row) drop.
    """
    per_user = (
        t["cancellation"]
        .groupBy(F.col("cancelled_by").alias("guest_id"))
        .agg(F.count(F.lit(1)).alias("cancellations"), F.sum("refund_amount").alias("total_refunded"))
    )
    guest = t["guest"].select(F.col("user_id").alias("guest_id"))
    users = t["users"].select(F.col("user_id").alias("guest_id"), F.col("full_name").alias("guest_name"))
    return (
        per_user.join(guest, "guest_id", "left_semi")
        .join(users, "guest_id")
        .select(
            "guest_name",
            "guest_id",
            F.col("cancellations").cast("bigint").alias("cancellations"),
            F.col("total_refunded").cast("decimal(20,2)").alias("total_refunded"),
        )
        .orderBy(F.col("cancellations").desc(), F.col("guest_id").asc())
    )


def active_amenity_pairs(t: Tables) -> DataFrame:
    """Distinct (listing_id, amenity_id) pairs of active listings and existing amenities."""
    active = t["listing"].where(is_active()).select("listing_id")
    amenity_ids = t["amenity"].select("amenity_id")
    return (
        t["listing_amenity"]
        .where(F.col("listing_id").isNotNull() & F.col("amenity_id").isNotNull())
        .distinct()
        .join(active, "listing_id", "left_semi")
        .join(amenity_ids, "amenity_id", "left_semi")
    )


def amenity_popularity(t: Tables) -> DataFrame:
    """Number of active listings offering each amenity name.

    Pairs are counted per amenity id first; the per-id counts then meet the
    amenity table and merge by name.
    """
    per_id = active_amenity_pairs(t).groupBy("amenity_id").agg(F.count(F.lit(1)).alias("n"))
    names = t["amenity"].select("amenity_id", "amenity_name")
    return (
        per_id.join(names, "amenity_id")
        .groupBy("amenity_name")
        .agg(F.sum("n").cast("bigint").alias("listing_count"))
        .orderBy(F.col("listing_count").desc(), F.col("amenity_name").asc())
    )


def monthly_booking_trend(t: Tables) -> DataFrame:
    """Earning bookings and their value per calendar month in which they were made."""
    return (
        earning_bookings(t, ["booking_id", "booking_date", "total_amount"])
        .groupBy(month_start_ts(F.col("booking_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("bookings"),
            F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )


def city_average_price(t: Tables) -> DataFrame:
    """Listing count and mean nightly price per city, listings of every status."""
    per_property = (
        t["listing"]
        .groupBy("property_id")
        .agg(
            F.count("listing_id").alias("n"),
            F.count("price_per_night").alias("priced"),
            F.sum("price_per_night").alias("price_sum"),
        )
    )
    prop = t["property"].select("property_id", "city")
    return (
        per_property.join(prop, "property_id")
        .groupBy("city")
        .agg(
            F.sum("n").cast("bigint").alias("listing_count"),
            F.sum("priced").alias("priced"),
            F.sum("price_sum").alias("price_sum"),
        )
        .select(
            "city",
            "listing_count",
            ratio2(F.col("price_sum"), F.col("priced"), "decimal(12,2)").alias("avg_price_per_night"),
        )
        .orderBy(F.col("avg_price_per_night").desc_nulls_first(), F.col("city").asc())
    )


def payment_status_breakdown(t: Tables) -> DataFrame:
    """Payment count and amount per payment status, no filter."""
    return (
        facts(t, "payment", ["payment_id", "payment_status", "amount"])
        .groupBy("payment_status")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payment_count"),
            F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        )
        .orderBy(F.col("total_amount").desc_nulls_first(), F.col("payment_status").asc())
    )


def unreviewed_bookings(t: Tables) -> DataFrame:
    """Completed bookings with no review."""
    completed = facts(
        t, "booking", ["booking_id", "guest_id", "check_out_date"], F.col("booking_status") == "Completed"
    )
    return completed.join(t["review"].select("booking_id"), "booking_id", "left_anti")


def guest_accounts(t: Tables) -> DataFrame:
    """Name and e-mail address of every guest."""
    guest = t["guest"].select(F.col("user_id").alias("guest_id"))
    users = t["users"].select(
        F.col("user_id").alias("guest_id"), F.col("full_name").alias("guest_name"), "email"
    )
    return users.join(guest, "guest_id", "left_semi")


def unreviewed_stays(t: Tables) -> DataFrame:
    """Completed stays with no review yet, one row per booking."""
    return (
        spread_join(unreviewed_bookings(t), guest_accounts(t), ["guest_id"], ["booking_id"])
        .select("guest_name", "booking_id", "check_out_date")
        .orderBy(F.col("check_out_date").desc(), F.col("booking_id").asc())
    )


def best_value_listings(t: Tables, min_rating: float = 4.0) -> DataFrame:
    """Well-rated active listings priced strictly below their city's mean price.

    The city mean is unrounded and spans every read-model row of the city.
    It is computed by a grouped aggregation (partial, so a city holding a
    large share of listings is no single hot task) and joined back on city;
    comparing ``price * count < sum`` avoids dividing at all.
    """
    v = active_listings_with_ratings(t).where(F.col("city").isNotNull())
    city = v.groupBy("city").agg(
        F.sum("price_per_night").alias("city_price_sum"),
        F.count("price_per_night").alias("city_priced"),
    )
    return (
        v.where(F.col("avg_rating") >= F.lit(min_rating).cast("decimal(12,2)"))
        .join(city, "city")
        .where(F.col("price_per_night") * F.col("city_priced") < F.col("city_price_sum"))
        .orderBy(F.col("avg_rating").desc(), F.col("listing_id").asc())
        .select("title", "city", "price_per_night", "avg_rating", "review_count")
    )
