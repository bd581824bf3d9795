"""Night-level views of stays: occupancy calendar, double bookings, monthly occupancy.

A stay is a distinct earning booking with check-out after check-in; it
occupies the nights from check-in up to the day before check-out.

Nothing here sorts or groups all stays of one listing in one task: the
calendar is keyed by (listing, night), which spreads even the busiest
listing over all its nights, and every later step is a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staybase.functions.exprs import is_earning, month_start, nights, ratio2
from staybase.sources.tables import Tables, facts


def stays(t: Tables) -> DataFrame:
    """Distinct earning stays (booking_id, listing_id, check_in_date, check_out_date)."""
    return facts(
        t,
        "booking",
        ["booking_id", "listing_id", "check_in_date", "check_out_date"],
        is_earning() & (F.col("check_out_date") > F.col("check_in_date")),
    )


def stay_nights(s: DataFrame) -> DataFrame:
    """One row per (stay, occupied night), with whether the night is its check-in."""
    night = F.explode(
        F.sequence(F.col("check_in_date"), F.date_sub(F.col("check_out_date"), 1), F.expr("INTERVAL 1 DAY"))
    )
    return s.select("booking_id", "listing_id", "check_in_date", night.alias("night")).select(
        "listing_id", "night", (F.col("night") == F.col("check_in_date")).alias("is_start")
    )


def night_counts(t: Tables) -> DataFrame:
    """Per (listing, night): stays occupying it and stays starting on it."""
    return (
        stay_nights(stays(t))
        .groupBy("listing_id", "night")
        .agg(F.count(F.lit(1)).alias("stays"), F.count(F.when(F.col("is_start"), F.lit(1))).alias("starts"))
    )


def listing_night_calendar(t: Tables) -> DataFrame:
    """For each listing and occupied night, how many earning stays occupy it."""
    return night_counts(t).select("listing_id", "night", "stays")


def overlapping_stays(t: Tables) -> DataFrame:
    """Per listing: overlapping pairs of stays and the most stays sharing one night.

    Two stays overlap when they share a night, and the first night they share
    is the later one's check-in. So on every night, each stay starting there
    overlaps every other stay occupying it, and the pairs among stays starting
    the same night overlap too:
    ``pairs = sum over nights of starts * (stays - starts) + starts * (starts - 1) / 2``.
    No pair is ever materialised.
    """
    per_night = night_counts(t)
    pairs = F.col("starts") * (F.col("stays") - F.col("starts")) + (
        F.col("starts") * (F.col("starts") - 1) / 2
    ).cast("bigint")
    return (
        per_night.groupBy("listing_id")
        .agg(
            F.sum(pairs).cast("bigint").alias("overlapping_pairs"),
            F.max("stays").cast("bigint").alias("max_concurrent"),
        )
        .where(F.col("overlapping_pairs") > 0)
    )


def monthly_occupancy(t: Tables) -> DataFrame:
    """Booked nights per listing and calendar month, split exactly at month boundaries.

    Each stay is expanded to the months it touches (not to its nights); the
    nights falling in a month are the overlap of the stay with that month.
    """
    s = stays(t)
    month = F.explode(
        F.sequence(
            month_start(F.col("check_in_date")),
            month_start(F.date_sub(F.col("check_out_date"), 1)),
            F.expr("INTERVAL 1 MONTH"),
        )
    )
    parts = s.select("listing_id", "check_in_date", "check_out_date", month.alias("month"))
    next_month = F.add_months(F.col("month"), 1)
    in_month = F.datediff(
        F.least(F.col("check_out_date"), next_month), F.greatest(F.col("check_in_date"), F.col("month"))
    )
    days = F.dayofmonth(F.last_day(F.col("month")))
    return (
        parts.groupBy("listing_id", "month")
        .agg(F.sum(in_month).cast("bigint").alias("booked_nights"))
        .join(t["listing"].select("listing_id"), "listing_id", "left_semi")
        .withColumn("occupancy_pct", ratio2(F.col("booked_nights") * 100, days))
    )


def listing_revpar(t: Tables) -> DataFrame:
    """Revenue per available night of each listing and month with a stay.

    A stay's amount is spread evenly over its nights, and each night counts in its
    own month. Stays are summed by listing and month before they meet the listings.
    """
    cols = ["booking_id", "listing_id", "check_in_date", "check_out_date", "total_amount"]
    s = facts(t, "booking", cols, is_earning() & (F.col("check_out_date") > F.col("check_in_date")))
    last_night = month_start(F.date_sub(F.col("check_out_date"), 1))
    months = F.sequence(month_start(F.col("check_in_date")), last_night, F.expr("INTERVAL 1 MONTH"))
    from_day = F.greatest(F.col("check_in_date"), F.col("month"))
    in_month = F.datediff(F.least(F.col("check_out_date"), F.add_months(F.col("month"), 1)), from_day)
    share = F.col("total_amount").cast("double") * in_month / F.datediff("check_out_date", "check_in_date")
    return (
        s.withColumn("month", F.explode(months))
        .groupBy("listing_id", "month")
        .agg(F.sum(share).alias("revenue"))
        .join(t["listing"].select("listing_id"), "listing_id", "left_semi")
        .withColumn("revpar", F.col("revenue") / F.dayofmonth(F.last_day("month")))
    )


def listing_price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listings in both of two listing snapshots whose nightly price differs, a price against none included."""
    old = before.select("listing_id", F.col("price_per_night").alias("old_price"))
    new = after.select("listing_id", F.col("price_per_night").alias("new_price"))
    return (
        old.join(new, "listing_id")
        .where(~F.col("old_price").eqNullSafe(F.col("new_price")))
        .withColumn("price_change", (F.col("new_price") - F.col("old_price")).cast("decimal(11,2)"))
    )


def stay_price_at_booking(t: Tables, price_history: DataFrame) -> DataFrame:
    """Earning stays priced at the nightly rate in force when they were booked.

    ``price_history`` has listing_id, price_per_night and valid_from; of prices that take
    effect at once the highest counts. Bookings and prices are put in order within one
    listing and day, and each day starts with the last price of the days before, so
    a busy listing is spread over its days.
    """
    cols = ["booking_id", "listing_id", "check_in_date", "check_out_date", "booking_date", "total_amount"]
    stay = is_earning() & (F.col("check_out_date") > F.col("check_in_date"))
    booked = facts(t, "booking", cols, stay).withColumnRenamed("booking_date", "at")
    prices = price_history.groupBy("listing_id", F.col("valid_from").alias("at")).agg(F.max("price_per_night").alias("price"))
    events = booked.unionByName(prices, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    earlier_days = Window.partitionBy("listing_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        events.groupBy("listing_id", "day")
        .agg(F.max(F.when(F.col("price").isNotNull(), F.struct("at", "price"))).alias("close"))
        .select("listing_id", "day", F.last("close.price", ignorenulls=True).over(earlier_days).alias("opening"))
    )
    so_far = Window.partitionBy("listing_id", "day").orderBy("at", F.col("booking_id").isNotNull())
    today = F.last("price", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    expected = (F.col("nightly_rate") * F.col("nights")).cast("decimal(20,2)")
    return (
        events.withColumn("today", today)
        .where("booking_id is not null")
        .join(opening, ["listing_id", "day"], "left")
        .withColumns({"nights": nights(), "nightly_rate": F.coalesce("today", "opening")})
        .withColumn("expected_amount", expected)
        .select(
            "booking_id", "listing_id", "nights", "nightly_rate", "expected_amount", "total_amount",
            (F.col("total_amount") - F.col("expected_amount")).cast("decimal(21,2)").alias("difference"),
        )
    )
