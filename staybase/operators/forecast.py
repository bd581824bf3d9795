"""Demand forecasts from past stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybase.functions.exprs import is_earning, timestamp_ntz
from staybase.sources.tables import Tables, facts


def city_demand_forecast(t: Tables, year: int = 2025, own_season_after: float = 2000.0) -> DataFrame:
    """Expected number of stays starting in each city in each month of ``year``.

    Only bookings made before the year are used. A city keeps its share of the stays of
    the last two years, and the yearly total stays that of the last year. Its months follow
    the season of all cities, and its own season the more, the more stays it has had:
    both weigh the same at ``own_season_after`` stays.
    """
    cols = ["booking_id", "listing_id", "check_in_date"]
    known = is_earning() & (F.col("booking_date") < timestamp_ntz(dt.date(year, 1, 1)))
    started = F.year("check_in_date")
    monthly = (
        facts(t, "booking", cols, known)
        .groupBy("listing_id", started.alias("year"), F.month("check_in_date").alias("m"))
        .agg(F.count("*").alias("n"))
        .join(t["listing"].select("listing_id", "property_id"), "listing_id")
        .join(t["property"].where("city is not null").select("property_id", "city"), "property_id")
        .groupBy("city", "m")
        .agg(
            F.sum(F.when(F.col("year").isin(year - 1, year - 2), F.col("n")).otherwise(0)).alias("recent"),
            F.sum(F.when(F.col("year") == year - 1, F.col("n")).otherwise(0)).alias("last"),
        )
    )
    by_month = [F.sum(F.when(F.col("m") == m, F.col("recent")).otherwise(0)).alias(f"m{m}") for m in range(1, 13)]
    cities = monthly.groupBy("city").agg(F.sum("recent").alias("recent"), F.array(*by_month).alias("months"))
    every = monthly.agg(F.sum("recent"), F.sum("last"), *by_month).first()
    total, last = every[0] or 1, every[1] or 0
    season = F.array(*[F.lit((n or 0) / total) for n in every[2:]])
    months = F.array(*[F.lit(dt.date(year, m, 1)) for m in range(1, 13)])
    own = (F.col("n") + own_season_after * F.col("share")) / (F.col("recent") + own_season_after)
    return (
        cities.select("city", "recent", F.explode(F.arrays_zip(months.alias("month"), F.col("months").alias("n"), season.alias("share"))).alias("at"))
        .select("city", "recent", "at.*")
        .select("city", "month", (F.col("recent") * (last / total) * own).alias("expected_stays"))
    )
