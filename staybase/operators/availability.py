"""Which nights of a listing are taken, as bitmaps that answer many searches at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybase.functions.exprs import is_active
from staybase.functions.joins import spread_join
from staybase.sources.tables import Tables

BLOCK = 64  # nights in one bitmap, a bit each


def night_blocks(arrive: str, leave: str) -> Column:
    """The nights from ``arrive`` to the day before ``leave``: an array of (block, nights), none if there is no night."""
    first, last = F.unix_date(arrive), F.unix_date(leave) - 1

    def bits(block: Column) -> Column:
        low = F.greatest(first - block * BLOCK, F.lit(0))
        high = F.least(last - block * BLOCK, F.lit(BLOCK - 1))
        every = F.lit(-1).cast("long")
        upto = F.call_function("shiftrightunsigned", every, (BLOCK - 1 - high).cast("int"))
        return F.struct(block.alias("block"), upto.bitwiseAND(F.call_function("shiftleft", every, low.cast("int"))).alias("nights"))

    blocks = F.sequence(F.floor(first / BLOCK), F.floor(last / BLOCK))
    return F.when(last >= first, F.transform(blocks, bits)).otherwise(F.array())


def availability_index(t: Tables, statuses: tuple[str, ...] = ("Confirmed", "Pending")) -> DataFrame:
    """The taken nights of every listing: listing_id, block (``BLOCK`` nights since 1970) and taken, their bitmap.

    A booking of one of the ``statuses`` takes its nights; one without nights takes none. A busy
    listing is one row per task and block before it is shuffled, and a year of any listing is six rows.
    """
    return (
        t["booking"]
        .where(F.col("booking_status").isin(*statuses))
        .select("listing_id", F.inline(night_blocks("check_in_date", "check_out_date")))
        .groupBy("listing_id", "block")
        .agg(F.bit_or("nights").alias("taken"))
    )


def mark_free(asked: DataFrame, index: DataFrame, keys: list[str]) -> DataFrame:
    """``asked`` with a column free: whether the listing_id has no taken night from arrive to leave.

    ``keys`` name the rows of a listing. Only rows that meet a taken night leave the join with the index.
    """
    taken = (
        asked.select(*keys, "listing_id", F.inline(night_blocks("arrive", "leave")))
        .join(index, ["listing_id", "block"])
        .where(F.col("nights").bitwiseAND(F.col("taken")) != 0)
        .select(*keys, "listing_id", F.lit(False).alias("free"))
        .distinct()
    )
    return asked.join(taken, [*keys, "listing_id"], "left").withColumn("free", F.coalesce("free", F.lit(True)))


def _offers(t: Tables) -> DataFrame:
    places = t["property"].select("property_id", "city")
    return t["listing"].where(is_active()).select("listing_id", "property_id", "price_per_night", "max_guests").join(places, "property_id")


def search_listings(t: Tables, searches: DataFrame, index: DataFrame) -> DataFrame:
    """Answers to many searches: the active listings in the city that fit the party and are free.

    ``searches`` has search_id, city, arrive, leave and party; ``index`` is that of
    ``availability_index``. Returns search_id, listing_id, price_per_night and stay_price.
    """
    asked = spread_join(_offers(t), searches, ["city"], ["listing_id"]).where("max_guests >= party")
    price = (F.col("price_per_night") * F.datediff("leave", "arrive")).cast("decimal(20,2)")
    return mark_free(asked, index, ["search_id"]).where("free").select("search_id", "listing_id", "price_per_night", price.alias("stay_price"))


def weekend_availability(t: Tables, index: DataFrame, as_of: dt.date, weekends: int = 13) -> DataFrame:
    """How many active listings of each city are free on each coming weekend, and the lowest price per night.

    A weekend is the two nights from Friday. Cities without a listing left have a row, too,
    with 0 free listings and no price.
    """
    friday = as_of + dt.timedelta(days=(4 - as_of.weekday()) % 7)
    fridays = F.explode(F.array(*[F.lit(friday + dt.timedelta(weeks=w)) for w in range(weekends)]))
    asked = _offers(t).select("listing_id", "city", "price_per_night", fridays.alias("arrive")).withColumn("leave", F.date_add("arrive", 2))
    return (
        mark_free(asked, index, ["arrive"])
        .groupBy("city", "arrive")
        .agg(
            F.count("*").alias("active_listings"),
            F.count_if("free").alias("free_listings"),
            F.min(F.when(F.col("free"), F.col("price_per_night"))).alias("lowest_price"),
        )
    )
