"""How long bookings last before they are cancelled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staybase.sources.tables import Tables, facts


def cancellation_timing(t: Tables, as_of: dt.date) -> DataFrame:
    """The share of bookings still standing after each day on which some are cancelled (Kaplan-Meier).

    A booking is watched from its day of booking to check-in or ``as_of``. One not cancelled
    by then counts as at risk as long as it was watched, so recent bookings don't make
    cancellations look rare. Bookings are counted by days first; the curve is drawn over these counts.
    """
    booking = facts(t, "booking", ["booking_id", "booking_date", "check_in_date", "booking_status"], by="booking_id")
    cancelled = t["cancellation"].groupBy("booking_id").agg(F.min(F.col("cancellation_date").cast("date")).alias("cancelled_on"))
    start, end = F.col("booking_date").cast("date"), F.least("check_in_date", F.lit(as_of))
    days = lambda until: F.greatest(F.datediff(until, start), F.lit(0))
    in_time = F.coalesce(F.col("cancelled_on") <= end, F.lit(False))
    unknown = (F.col("booking_status") == "Cancelled") & F.col("cancelled_on").isNull()
    counts = (
        booking.join(cancelled, "booking_id", "left")
        .where(~F.coalesce(unknown, F.lit(False)))
        .groupBy(F.when(in_time, days(F.col("cancelled_on"))).otherwise(days(end)).alias("day"))
        .agg(F.count("*").alias("n"), F.count_if(in_time).alias("cancelled"))
    )
    onwards = Window.orderBy(F.desc("day"))  # one row a day, so a task has thousands at most
    at_risk = counts.withColumn("at_risk", F.sum("n").over(onwards)).where("cancelled > 0")
    stay = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(Window.orderBy("day"))
    return at_risk.select("day", "at_risk", "cancelled", stay.alias("still_booked"))
