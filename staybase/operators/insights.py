"""Further marketplace reports: per guest, host, city and month.

Same conventions as ``reports``: facts are de-duplicated on the projection a
report needs, reduced to one row per join key (listing, host, guest, month)
with map-side partial aggregation, and only then joined to dimension tables.
Statuses are compared exactly as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staybase.functions.exprs import is_active, is_earning, month_start, nights, ratio2
from staybase.functions.joins import spread_join
from staybase.operators.reports import (
    AS_OF,
    active_amenity_pairs,
    earning_bookings,
    listing_review_counts,
    mean_rating,
    guest_accounts,
    unreviewed_bookings,
)
from staybase.sources.tables import Tables, facts, work_root


def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(20,2)")


def _count(cond=None) -> F.Column:
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, F.lit(1)))


def _listing_property(t: Tables, *cols: str) -> DataFrame:
    """listing_id with the named property columns."""
    return t["listing"].select("listing_id", "property_id").join(
        t["property"].select("property_id", *cols), "property_id"
    )


def listing_review_stats(t: Tables) -> DataFrame:
    """Review statistics for every listing, whatever its status."""
    reviews = facts(t, "review", ["review_id", "listing_id", "rating", "review_date"])
    stats = reviews.groupBy("listing_id").agg(
        _count().alias("review_count"),
        F.count("rating").alias("rated_count"),
        F.sum("rating").alias("rating_sum"),
        _count(F.col("rating").isin(1, 2)).alias("low_ratings"),
        F.max("review_date").alias("last_review_date"),
    )
    zero = F.lit(0).cast("bigint")
    return t["listing"].select("listing_id").join(stats, "listing_id", "left").select(
        "listing_id",
        F.coalesce("review_count", zero).alias("review_count"),
        F.coalesce("rated_count", zero).alias("rated_count"),
        mean_rating().alias("avg_rating"),
        F.coalesce("low_ratings", zero).alias("low_ratings"),
        "last_review_date",
    )


def guest_booking_history(t: Tables) -> DataFrame:
    """Per guest: bookings made, earning stays, nights, spend and cancellations."""
    b = facts(
        t,
        "booking",
        ["booking_id", "guest_id", "booking_status", "check_in_date", "check_out_date", "total_amount", "booking_date"],
    )
    earning = is_earning()
    per_guest = b.groupBy("guest_id").agg(
        _count().alias("bookings"),
        _count(earning).alias("earning_bookings"),
        F.sum(F.when(earning, nights())).alias("nights"),
        F.sum(F.when(earning, F.col("total_amount"))).alias("spend"),
        _count(F.col("booking_status") == "Cancelled").alias("cancelled_bookings"),
        F.min("booking_date").alias("first_booking"),
        F.max("booking_date").alias("last_booking"),
    )
    cancels = t["cancellation"].groupBy(F.col("cancelled_by").alias("guest_id")).agg(
        _count().alias("cancellations_made")
    )
    zero = F.lit(0).cast("bigint")
    return (
        t["guest"]
        .select(F.col("user_id").alias("guest_id"))
        .join(per_guest, "guest_id", "left")
        .join(cancels, "guest_id", "left")
        .select(
            "guest_id",
            F.coalesce("bookings", zero).alias("bookings"),
            F.coalesce("earning_bookings", zero).alias("earning_bookings"),
            F.coalesce(F.col("nights").cast("bigint"), zero).alias("nights"),
            F.coalesce(F.col("spend").cast("decimal(20,2)"), _zero_money()).alias("spend"),
            F.coalesce("cancelled_bookings", zero).alias("cancelled_bookings"),
            F.coalesce("cancellations_made", zero).alias("cancellations_made"),
            "first_booking",
            "last_booking",
        )
    )


def host_portfolio(t: Tables) -> DataFrame:
    """Per host: properties, listings, active listings, earning bookings, revenue, review mean."""
    per_listing_bookings = (
        earning_bookings(t, ["booking_id", "listing_id", "total_amount"])
        .groupBy("listing_id")
        .agg(_count().alias("nb"), F.sum("total_amount").alias("amount"))
    )
    per_listing_reviews = listing_review_counts(t).select("listing_id", "rated_count", "rating_sum")
    listing = (
        t["listing"]
        .select("listing_id", "property_id", "availability_status")
        .join(per_listing_bookings, "listing_id", "left")
        .join(per_listing_reviews, "listing_id", "left")
        .groupBy("property_id")
        .agg(
            _count().alias("listings"),
            _count(is_active()).alias("active_listings"),
            F.sum("nb").alias("earning_bookings"),
            F.sum("amount").alias("revenue"),
            F.sum("rated_count").alias("rated_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    per_host = (
        t["property"]
        .select("property_id", "host_id")
        .join(listing, "property_id", "left")
        .groupBy("host_id")
        .agg(
            _count().alias("properties"),
            F.sum("listings").alias("listings"),
            F.sum("active_listings").alias("active_listings"),
            F.sum("earning_bookings").alias("earning_bookings"),
            F.sum("revenue").alias("revenue"),
            F.sum("rated_count").alias("rated_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        t["host"]
        .select(F.col("user_id").alias("host_id"))
        .join(per_host, "host_id", "left")
        .select(
            "host_id",
            F.coalesce(F.col("properties").cast("bigint"), zero).alias("properties"),
            F.coalesce(F.col("listings").cast("bigint"), zero).alias("listings"),
            F.coalesce(F.col("active_listings").cast("bigint"), zero).alias("active_listings"),
            F.coalesce(F.col("earning_bookings").cast("bigint"), zero).alias("earning_bookings"),
            F.coalesce(F.col("revenue").cast("decimal(20,2)"), _zero_money()).alias("revenue"),
            mean_rating().alias("avg_rating"),
        )
    )


def host_monthly_revenue(t: Tables) -> DataFrame:
    """Earning bookings and revenue per host per month the booking was made."""
    per_listing = (
        earning_bookings(t, ["booking_id", "listing_id", "booking_date", "total_amount"])
        .groupBy("listing_id", month_start(F.col("booking_date")).alias("month"))
        .agg(_count().alias("n"), F.sum("total_amount").alias("amount"))
    )
    return (
        per_listing.join(_listing_property(t, "host_id"), "listing_id")
        .groupBy("host_id", "month")
        .agg(
            F.sum("n").cast("bigint").alias("bookings"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        )
    )


def city_monthly_revenue(t: Tables) -> DataFrame:
    """Earning bookings, nights and revenue per city per month of check-in."""
    per_listing = (
        earning_bookings(t, ["booking_id", "listing_id", "check_in_date", "check_out_date", "total_amount"])
        .groupBy("listing_id", month_start(F.col("check_in_date")).alias("month"))
        .agg(_count().alias("n"), F.sum(nights()).alias("nights"), F.sum("total_amount").alias("amount"))
    )
    return (
        per_listing.join(_listing_property(t, "city"), "listing_id")
        .groupBy("city", "month")
        .agg(
            F.sum("n").cast("bigint").alias("bookings"),
            F.sum("nights").cast("bigint").alias("nights"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        )
    )


def cancellation_rates(t: Tables) -> DataFrame:
    """Share of bookings cancelled per city."""
    per_listing = (
        facts(t, "booking", ["booking_id", "listing_id", "booking_status"])
        .groupBy("listing_id")
        .agg(
            F.count("booking_status").alias("n"),
            _count(F.col("booking_status") == "Cancelled").alias("c"),
        )
    )
    return (
        per_listing.join(_listing_property(t, "city"), "listing_id")
        .groupBy("city")
        .agg(F.sum("n").cast("bigint").alias("bookings"), F.sum("c").cast("bigint").alias("cancelled"))
        .withColumn("cancel_pct", ratio2(F.col("cancelled") * 100, F.col("bookings")))
    )


def host_refund_totals(t: Tables) -> DataFrame:
    """Per host: cancellations on their listings, who cancelled, and refunds paid.

    Cancellations are first reduced to one row per (listing, canceller);
    whether the canceller is the host is known only after the property join.
    """
    b = facts(t, "booking", ["booking_id", "guest_id", "listing_id"])
    per_canceller = (
        t["cancellation"]
        .select("booking_id", "cancelled_by", "refund_amount")
        .join(b, "booking_id")
        .groupBy("listing_id", "cancelled_by")
        .agg(
            _count().alias("n"),
            _count(F.col("cancelled_by") == F.col("guest_id")).alias("by_guest"),
            F.sum("refund_amount").alias("refunded"),
            _count(F.col("refund_amount").isNull()).alias("null_refunds"),
        )
    )
    return (
        per_canceller.join(_listing_property(t, "host_id"), "listing_id")
        .groupBy("host_id")
        .agg(
            F.sum("n").cast("bigint").alias("cancellations"),
            F.sum(F.when(F.col("cancelled_by") == F.col("host_id"), F.col("n")).otherwise(0))
            .cast("bigint")
            .alias("by_host"),
            F.sum("by_guest").cast("bigint").alias("by_guest"),
            F.coalesce(F.sum("refunded").cast("decimal(20,2)"), _zero_money()).alias("refunded"),
            F.sum("null_refunds").cast("bigint").alias("null_refunds"),
        )
    )


def guest_review_reminders(t: Tables) -> DataFrame:
    """Per guest, completed stays still lacking a review (one reminder per guest)."""
    return (
        unreviewed_bookings(t)
        .groupBy("guest_id")
        .agg(_count().alias("stays"), F.max("check_out_date").alias("latest_check_out"))
        .join(guest_accounts(t), "guest_id")
        .select("guest_id", "guest_name", "email", "stays", "latest_check_out")
    )


def rating_histogram(t: Tables) -> DataFrame:
    """Count of distinct reviews per (listing, rating as stored, NULL included)."""
    return (
        facts(t, "review", ["review_id", "listing_id", "rating"])
        .groupBy("listing_id", "rating")
        .agg(_count().alias("reviews"))
    )


def city_price_percentiles(t: Tables) -> DataFrame:
    """Exact median and 90th percentile of nightly price of active listings per city.

    Prices are first counted per (city, price), so the exact percentile
    aggregate works on weighted distinct values, which bounds its state by the
    number of distinct prices of a city rather than its listings.
    """
    priced = (
        t["listing"]
        .where(is_active() & F.col("price_per_night").isNotNull())
        .select("property_id", "price_per_night")
        .join(t["property"].select("property_id", "city"), "property_id")
        .groupBy("city", "price_per_night")
        .agg(_count().alias("w"))
    )
    price = F.col("price_per_night").cast("double")
    return priced.groupBy("city").agg(
        F.sum("w").cast("bigint").alias("listings"),
        F.percentile(price, F.lit(0.5), F.col("w")).alias("median_price"),
        F.percentile(price, F.lit(0.9), F.col("w")).alias("p90_price"),
    )


def _active_pair_names(t: Tables) -> DataFrame:
    """Distinct (listing_id, amenity_id, amenity_name) of active listings."""
    return active_amenity_pairs(t).join(t["amenity"].select("amenity_id", "amenity_name"), "amenity_id")


def top_amenities_by_city(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` most offered amenity names among the active listings of each city."""
    per_listing_city = (
        active_amenity_pairs(t)
        .join(_listing_property(t, "city"), "listing_id")
        .groupBy("city", "amenity_id")
        .agg(_count().alias("n"))
    )
    counts = (
        per_listing_city.join(t["amenity"].select("amenity_id", "amenity_name"), "amenity_id")
        .groupBy("city", "amenity_name")
        .agg(F.sum("n").cast("bigint").alias("listing_count"))
    )
    w = Window.partitionBy("city").orderBy(F.col("listing_count").desc(), F.col("amenity_name").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("city", "rank", "amenity_name", "listing_count")
    )


def amenity_pairs(t: Tables) -> DataFrame:
    """How many active listings offer each pair of amenity names together.

    Pairs are not formed per listing. Names are numbered 0..K-1 (K is the
    number of distinct names of the amenity table, a small, fixed dimension);
    each listing becomes a bit mask of its names, listings are counted per
    distinct mask, and for every name ``a`` the counts of listings holding
    ``a`` and each other name ``b`` are summed over masks in one aggregation
    with K conditional sums. The K x K table is then unpivoted.
    """
    names = t["amenity"].select("amenity_name").distinct()
    n_names = names.count()
    if n_names < 2:
        return t["amenity"].sparkSession.createDataFrame([], "name_a string, name_b string, listings bigint")
    # the numbering is used three times; materialise it once in the checkpoint folder
    work_root(names.sparkSession)
    numbered = names.withColumn(
        "idx", (F.row_number().over(Window.orderBy(F.col("amenity_name").asc())) - 1).cast("int")
    ).checkpoint()
    words = (n_names + 62) // 63
    held = (
        _active_pair_names(t)
        .join(numbered, "amenity_name")
        .select("listing_id", "idx")
        .distinct()
    )
    mask_cols = [
        F.bit_or(
            F.when(
                (F.col("idx") >= 63 * w) & (F.col("idx") < 63 * (w + 1)),
                F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("idx") - 63 * w),
            ).otherwise(F.lit(0).cast("bigint"))
        ).alias(f"m{w}")
        for w in range(words)
    ]
    masks = held.groupBy("listing_id").agg(*mask_cols)
    mcols = [f"m{w}" for w in range(words)]
    per_mask = masks.groupBy(*mcols).agg(_count().alias("listings"))

    def has(idx_col: F.Column) -> F.Column:
        word = F.element_at(F.array(*[F.col(c) for c in mcols]), (F.floor(idx_col / 63) + 1).cast("int"))
        return F.call_function("shiftright", word, (idx_col % 63).cast("int")).bitwiseAND(F.lit(1)) == 1

    present = per_mask.select(
        *mcols, "listings", F.explode(F.sequence(F.lit(0), F.lit(n_names - 1))).alias("a")
    ).where(has(F.col("a")))
    sums = [
        F.sum(F.when(has(F.lit(b)), F.col("listings")).otherwise(0)).alias(f"b{b}") for b in range(n_names)
    ]
    table = present.groupBy("a").agg(*sums)
    cells = table.select(
        "a",
        F.explode(
            F.array(*[F.struct(F.lit(b).alias("b"), F.col(f"b{b}").alias("n")) for b in range(n_names)])
        ).alias("cell"),
    ).select("a", "cell.b", "cell.n")
    name_of = numbered.select(F.col("idx"), F.col("amenity_name"))
    return (
        cells.where((F.col("a") < F.col("b")) & (F.col("n") > 0))
        .join(name_of.withColumnRenamed("idx", "a").withColumnRenamed("amenity_name", "name_a"), "a")
        .join(name_of.withColumnRenamed("idx", "b").withColumnRenamed("amenity_name", "name_b"), "b")
        .select("name_a", "name_b", F.col("n").cast("bigint").alias("listings"))
    )


def lead_time_histogram(t: Tables) -> DataFrame:
    """Bookings and cancellations per lead time in days (check-in minus booking day)."""
    lead = F.datediff(F.col("check_in_date"), F.col("booking_date").cast("date"))
    return (
        facts(
            t,
            "booking",
            ["booking_id", "check_in_date", "booking_date", "booking_status"],
            F.col("booking_status").isNotNull(),
        )
        .groupBy(lead.cast("int").alias("lead_days"))
        .agg(_count().alias("bookings"), _count(F.col("booking_status") == "Cancelled").alias("cancelled"))
    )


def stay_length_histogram(t: Tables) -> DataFrame:
    """Earning stays and their revenue per length of stay in nights."""
    return (
        earning_bookings(t, ["booking_id", "check_in_date", "check_out_date", "total_amount"])
        .groupBy(nights().cast("int").alias("nights"))
        .agg(_count().alias("stays"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))
    )


def repeat_guests(t: Tables) -> DataFrame:
    """Per host, how many guests came back for more than one earning stay."""
    per_listing_guest = (
        earning_bookings(t, ["booking_id", "guest_id", "listing_id"], F.col("guest_id").isNotNull())
        .groupBy("listing_id", "guest_id")
        .agg(_count().alias("n"))
    )
    per_host_guest = (
        per_listing_guest.join(_listing_property(t, "host_id"), "listing_id")
        .groupBy("host_id", "guest_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_host_guest.groupBy("host_id")
        .agg(_count().alias("guests"), _count(F.col("n") >= 2).alias("repeat_guests"))
        .withColumn("repeat_pct", ratio2(F.col("repeat_guests") * 100, F.col("guests")))
    )


def host_rating_gap(t: Tables) -> DataFrame:
    """Each host's stored rating against the mean review rating of their listings."""
    per_listing = (
        facts(t, "review", ["review_id", "listing_id", "rating"], F.col("rating").isNotNull())
        .groupBy("listing_id")
        .agg(_count().alias("n"), F.sum("rating").alias("s"))
    )
    per_host = (
        per_listing.join(_listing_property(t, "host_id"), "listing_id")
        .groupBy("host_id")
        .agg(F.sum("n").alias("reviews"), F.sum("s").alias("s"))
    )
    host = t["host"].where(F.col("host_rating").isNotNull()).select(
        F.col("user_id").alias("host_id"), "host_rating"
    )
    mean = ratio2(F.col("s"), F.col("reviews"))
    return host.join(per_host, "host_id").select(
        "host_id",
        "host_rating",
        F.col("reviews").cast("bigint").alias("reviews"),
        mean.alias("review_mean"),
        (mean - F.col("host_rating")).cast("decimal(13,2)").alias("gap"),
    )


def _payments(t: Tables) -> DataFrame:
    return facts(t, "payment", ["payment_id", "booking_id", "amount", "payment_status"], by="booking_id")


def multi_payment_bookings(t: Tables) -> DataFrame:
    """Bookings with two or more completed payments: possible double charges."""
    paid = (
        _payments(t)
        .where(F.col("payment_status") == "Completed")
        .groupBy("booking_id")
        .agg(_count().alias("completed_payments"), F.sum("amount").alias("completed_amount"))
        .where(F.col("completed_payments") >= 2)
    )
    booked = facts(t, "booking", ["booking_id", "total_amount"], by="booking_id")
    return paid.join(booked, "booking_id", "left").select(
        "booking_id",
        "completed_payments",
        F.col("completed_amount").cast("decimal(20,2)").alias("completed_amount"),
        "total_amount",
    )


def host_payouts(t: Tables) -> DataFrame:
    """Per host and month of payment: completed payments, refunds and the net owed.

    Distinct payments with a payment date and status exactly 'Completed' or
    'Refunded' on bookings of the host's listings (booking -> listing ->
    property). Payments are summed per (booking, month) first, so only those
    sums are joined to the booking's listing.
    """
    status = F.col("payment_status")
    per_booking = (
        _payments_dated(t)
        .where(status.isin("Completed", "Refunded"))
        .groupBy("booking_id", month_start(F.col("payment_date")).alias("month"))
        .agg(
            F.sum(F.when(status == "Completed", F.col("amount"))).alias("paid"),
            F.sum(F.when(status == "Refunded", F.col("amount"))).alias("refunded"),
            _count().alias("n"),
        )
    )
    bookings = facts(t, "booking", ["booking_id", "listing_id"], by="booking_id")
    paid = F.coalesce(F.sum("paid"), _zero_money()).cast("decimal(20,2)")
    refunded = F.coalesce(F.sum("refunded"), _zero_money()).cast("decimal(20,2)")
    return (
        per_booking.join(bookings, "booking_id")
        .join(_listing_property(t, "host_id"), "listing_id")
        .groupBy("host_id", "month")
        .agg(F.sum("n").cast("bigint").alias("payments"), paid.alias("paid"), refunded.alias("refunded"))
        .withColumn("net", (F.col("paid") - F.col("refunded")).cast("decimal(21,2)"))
    )


def _payments_dated(t: Tables) -> DataFrame:
    return facts(
        t, "payment", ["payment_id", "booking_id", "amount", "payment_status", "payment_date"],
        F.col("payment_date").isNotNull(), by="booking_id",
    )


def payment_reconciliation(t: Tables) -> DataFrame:
    """Earning bookings whose completed payments net of refunds differ from the booked amount."""
    per_booking = _payments(t).groupBy("booking_id").agg(
        F.sum(F.when(F.col("payment_status") == "Completed", F.col("amount"))).alias("paid"),
        F.sum(F.when(F.col("payment_status") == "Refunded", F.col("amount"))).alias("refunded"),
    )
    zero = _zero_money()
    paid = F.coalesce(F.col("paid").cast("decimal(20,2)"), zero)
    refunded = F.coalesce(F.col("refunded").cast("decimal(20,2)"), zero)
    out = (
        earning_bookings(t, ["booking_id", "total_amount"], by="booking_id")
        .join(per_booking, "booking_id", "left")
        .select("booking_id", "total_amount", paid.alias("paid"), refunded.alias("refunded"))
        .withColumn(
            "difference", (F.col("paid") - F.col("refunded") - F.col("total_amount")).cast("decimal(21,2)")
        )
    )
    return out.where(F.col("difference").isNull() | (F.col("difference") != 0))


def available_listing_search(
    t: Tables,
    city: str = "Port Irvane",
    arrive: dt.date = dt.date(2026, 8, 1),
    leave: dt.date = dt.date(2026, 8, 8),
    party: int = 2,
) -> DataFrame:
    """Active listings in ``city`` that fit ``party`` and are free from ``arrive`` to ``leave``."""
    stay_nights = (leave - arrive).days
    busy = (
        t["booking"]
        .where(
            F.col("booking_status").isin("Confirmed", "Pending")
            & (F.col("check_in_date") < F.lit(leave))
            & (F.col("check_out_date") > F.lit(arrive))
        )
        .select("listing_id")
    )
    prop = t["property"].where(F.col("city") == city).select("property_id", "title")
    return (
        t["listing"]
        .where(is_active() & (F.col("max_guests") >= party))
        .select("listing_id", "property_id", "price_per_night", "max_guests")
        .join(prop, "property_id")
        .join(busy, "listing_id", "left_anti")
        .select(
            "listing_id",
            "title",
            "price_per_night",
            "max_guests",
            (F.col("price_per_night") * F.lit(stay_nights)).cast("decimal(20,2)").alias("stay_price"),
        )
    )


def suspended_host_listings(t: Tables) -> DataFrame:
    """Active listings whose host's users row is suspended or deactivated."""
    users = t["users"].where(F.col("status").isin("Suspended", "Deactivated")).select(
        F.col("user_id").alias("host_id"), F.col("status").alias("host_status")
    )
    return (
        t["listing"]
        .where(is_active())
        .select("listing_id", "property_id")
        .join(t["property"].select("property_id", "host_id", "title"), "property_id")
        .join(users, "host_id")
        .select("listing_id", "host_id", "host_status", "title")
    )


def admin_approvals(t: Tables) -> DataFrame:
    """Bookings approved per admin per month, and how many ended cancelled."""
    per_admin = (
        facts(
            t, "booking", ["booking_id", "admin_id", "booking_date", "booking_status"], F.col("admin_id").isNotNull()
        )
        .groupBy("admin_id", month_start(F.col("booking_date")).alias("month"))
        .agg(_count().alias("approved"), _count(F.col("booking_status") == "Cancelled").alias("cancelled"))
    )
    admins = t["admins"].select(F.col("user_id").alias("admin_id"), "role")
    return per_admin.join(admins, "admin_id").select("admin_id", "month", "role", "approved", "cancelled")


def stale_listings(t: Tables, as_of: dt.date = AS_OF, window_days: int = 180) -> DataFrame:
    """Active listings where no earning stay began in the ``window_days`` before ``as_of``."""
    start = as_of - dt.timedelta(days=window_days)
    check_in = F.col("check_in_date")
    per_listing = (
        t["booking"]
        .where(is_earning() & (check_in < F.lit(as_of)))
        .groupBy("listing_id")
        .agg(
            F.max("check_in_date").alias("last_check_in"),
            F.max(F.when(check_in >= F.lit(start), F.lit(1))).alias("recent"),
        )
    )
    return (
        t["listing"]
        .where(is_active())
        .select("listing_id")
        .join(per_listing, "listing_id", "left")
        .where(F.col("recent").isNull())
        .select("listing_id", "last_check_in")
    )


def revenue_rollup(t: Tables) -> DataFrame:
    """Earning revenue by country, city and year of check-in, with subtotals.

    Levels: 'city' (country, city, year), 'country' (country, year), 'year'
    and one 'all' row, computed as grouping sets over per-listing-year sums.
    """
    per_listing = (
        earning_bookings(t, ["booking_id", "listing_id", "check_in_date", "total_amount"])
        .groupBy("listing_id", F.year("check_in_date").alias("year"))
        .agg(_count().alias("n"), F.sum("total_amount").alias("amount"))
    )
    joined = per_listing.join(_listing_property(t, "country", "city"), "listing_id")
    sets = joined.groupingSets(
        [["country", "city", "year"], ["country", "year"], ["year"], []], "country", "city", "year"
    ).agg(
        F.sum("n").cast("bigint").alias("bookings"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        F.grouping_id("country", "city", "year").alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "city")
        .when(F.col("gid") == 2, "country")
        .when(F.col("gid") == 6, "year")
        .otherwise("all")
    )
    return sets.select(
        level.alias("level"), "country", "city", F.col("year").cast("int").alias("year"), "bookings", "revenue"
    )


def monthly_rating_trend(t: Tables) -> DataFrame:
    """Reviews, mean rating and share of five-star ratings per month of review date."""
    return (
        facts(t, "review", ["review_id", "review_date", "rating"])
        .groupBy(month_start(F.col("review_date")).alias("month"))
        .agg(
            _count().alias("reviews"),
            F.sum("rating").alias("s"),
            F.count("rating").alias("rated"),
            _count(F.col("rating") == 5).alias("fives"),
        )
        .select(
            "month",
            "reviews",
            ratio2(F.col("s"), F.col("rated")).alias("avg_rating"),
            ratio2(F.col("fives") * 100, F.col("rated")).alias("share_5"),
        )
    )


def email_key(c: F.Column) -> F.Column:
    """An e-mail address without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def duplicate_accounts(t: Tables) -> DataFrame:
    """Users whose e-mail addresses match once case and surrounding spaces are ignored."""
    keyed = t["users"].select("user_id", email_key(F.col("email")).alias("email_key")).distinct()
    shared = keyed.groupBy("email_key").agg(_count().alias("group_size")).where(F.col("group_size") >= 2)
    return spread_join(keyed, shared, ["email_key"], ["user_id"]).select("email_key", "user_id", "group_size")


def review_mismatches(t: Tables) -> DataFrame:
    """Reviews whose guest or listing differ from those of the booking they review."""
    r = facts(t, "review", ["review_id", "booking_id", "guest_id", "listing_id"], by="booking_id")
    b = facts(t, "booking", ["booking_id", "guest_id", "listing_id", "booking_status"], by="booking_id").select(
        "booking_id",
        F.col("guest_id").alias("b_guest"),
        F.col("listing_id").alias("b_listing"),
        "booking_status",
    )
    guest_differs = ~F.coalesce(F.col("guest_id") == F.col("b_guest"), F.lit(False))
    listing_differs = ~F.coalesce(F.col("listing_id") == F.col("b_listing"), F.lit(False))
    return (
        r.join(b, "booking_id")
        .select(
            "review_id",
            "booking_id",
            guest_differs.alias("guest_differs"),
            listing_differs.alias("listing_differs"),
            "booking_status",
        )
        .where(F.col("guest_differs") | F.col("listing_differs"))
    )


def over_capacity_bookings(t: Tables) -> DataFrame:
    """Earning bookings with more guests than their listing allows."""
    listing = t["listing"].where(F.col("max_guests").isNotNull()).select("listing_id", "max_guests")
    return (
        earning_bookings(t, ["booking_id", "listing_id", "no_of_guests"], F.col("no_of_guests").isNotNull())
        .join(listing, "listing_id")
        .where(F.col("no_of_guests") > F.col("max_guests"))
        .select(
            "booking_id",
            "listing_id",
            "no_of_guests",
            "max_guests",
            (F.col("no_of_guests") - F.col("max_guests")).cast("int").alias("excess"),
        )
    )


def booking_status_mix(t: Tables) -> DataFrame:
    """Share of each booking status (as stored) per month the booking was made."""
    counts = (
        facts(t, "booking", ["booking_id", "booking_date", "booking_status"])
        .groupBy(month_start(F.col("booking_date")).alias("month"), "booking_status")
        .agg(_count().alias("bookings"))
    )
    totals = counts.groupBy(F.col("month").alias("m")).agg(F.sum("bookings").alias("month_total"))
    return counts.join(totals, F.col("month").eqNullSafe(F.col("m"))).select(
        "month",
        "booking_status",
        "bookings",
        ratio2(F.col("bookings") * 100, F.col("month_total")).alias("share_pct"),
    )


def payment_method_mix(t: Tables) -> DataFrame:
    """Payments per method and status per month of payment."""
    status = F.col("payment_status")
    return (
        facts(
            t,
            "payment",
            ["payment_id", "payment_date", "payment_method", "payment_status", "amount"],
            F.col("payment_date").isNotNull(),
        )
        .groupBy(month_start(F.col("payment_date")).alias("month"), "payment_method")
        .agg(
            _count().alias("payments"),
            _count(status == "Completed").alias("completed"),
            _count(status == "Failed").alias("failed"),
            _count(status == "Refunded").alias("refunded"),
            F.sum("amount").cast("decimal(20,2)").alias("amount"),
        )
        .withColumn("failed_pct", ratio2(F.col("failed") * 100, F.col("payments")))
    )


def guest_cohort_retention(t: Tables) -> DataFrame:
    """Of the guests whose first earning booking fell in a month, how many book in each later month.

    Bookings are first reduced to distinct (guest, month) pairs; a guest's
    cohort is the earliest of its own months, found by a window over those
    few rows per guest, so a frequent traveller is never one large group.
    """
    months = (
        earning_bookings(t, ["booking_id", "guest_id", "booking_date"], F.col("guest_id").isNotNull())
        .select("guest_id", month_start(F.col("booking_date")).alias("month"))
        .distinct()
    )
    with_cohort = months.withColumn("cohort", F.min("month").over(Window.partitionBy("guest_id")))
    per_cell = (
        with_cohort.groupBy(
            "cohort", F.months_between("month", "cohort").cast("int").alias("months_after")
        )
        .agg(_count().alias("guests"))
    )
    sizes = per_cell.where(F.col("months_after") == 0).select("cohort", F.col("guests").alias("cohort_size"))
    return per_cell.join(sizes, "cohort").select("cohort", "months_after", "guests", "cohort_size")
