"""Other places to stay for guests whose coming stay fell through."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staybase.functions.exprs import is_active
from staybase.functions.joins import spread_join
from staybase.functions.places import ranked
from staybase.operators.availability import mark_free
from staybase.sources.tables import Tables, facts

CLOSED_ACCOUNTS = ("Suspended", "Deactivated")


def _hosted(t: Tables) -> DataFrame:
    """Listings with the city they are in and the account status of their host."""
    listing = facts(t, "listing", ["listing_id", "property_id", "availability_status", "price_per_night", "max_guests"])
    place = facts(t, "property", ["property_id", "host_id", "city"])
    account = facts(t, "users", ["user_id", "status"]).select(F.col("user_id").alias("host_id"), "status")
    return listing.join(place, "property_id").join(account, "host_id", "left").drop("property_id", "host_id")


def lost_stays(t: Tables, hosted: DataFrame, as_of: dt.date) -> DataFrame:
    """Stays from after ``as_of`` that others than the guest cancelled, or whose host's account is closed.

    Returns booking_id, guest_id, listing_id, city, arrive, leave and party.
    """
    coming = (F.col("check_in_date") > F.lit(as_of)) & (F.col("check_out_date") > F.col("check_in_date"))
    coming &= F.col("guest_id").isNotNull() & F.col("booking_status").isin("Cancelled", "Confirmed")
    columns = ["booking_id", "guest_id", "listing_id", "check_in_date", "check_out_date", "no_of_guests", "booking_status"]
    stays = facts(t, "booking", columns, coming)
    by = t["cancellation"].select(F.col("booking_id").alias("cancelled"), "cancelled_by")
    by_others = (F.col("booking_id") == F.col("cancelled")) & (F.col("cancelled_by") != F.col("guest_id"))
    cancelled = stays.where("booking_status = 'Cancelled'").join(by, by_others, "left_semi")
    closed = F.col("status").isin(*CLOSED_ACCOUNTS)
    stays = cancelled.unionByName(stays.where("booking_status = 'Confirmed'"))
    places = hosted.select("listing_id", "city", closed.alias("closed"))
    return (
        spread_join(stays, places, ["listing_id"], ["booking_id"])
        .where((F.col("booking_status") == "Cancelled") | F.col("closed"))
        .select(
            "booking_id", "guest_id", "listing_id", "city", F.col("check_in_date").alias("arrive"),
            F.col("check_out_date").alias("leave"), F.col("no_of_guests").alias("party"),
        )
    )


def rebooking_offers(t: Tables, index: DataFrame, as_of: dt.date, top: int = 5) -> DataFrame:
    """The ``top`` cheapest free listings in the same city for the nights of every lost stay.

    ``index`` is that of ``availability_index``. Offered are active listings of active hosts that have a
    price and take the party, never the lost one; equal prices are ranked by id.

    Listings are put in order of price once for every city and size of party asked for.
    Each stay then tries the first few, and only stays that still lack offers go on
    to the next, four times as many each time. So most stays see a small part
    of their city, and those in a full city see all of it.
    """
    hosted = _hosted(t)
    lost = lost_stays(t, hosted, as_of).where("city is not null and party is not null")
    lost = lost.withColumn("market", F.struct("city", "party")).drop("city", "party").checkpoint()
    offered = hosted.where(is_active() & (F.col("status") == "Active") & (F.col("price_per_night") > 0))
    parties = lost.select("market.*").groupBy("city").agg(F.collect_set("party").alias("parties"))  # a few sizes a city
    fits = F.explode(F.filter("parties", lambda party: party <= F.col("max_guests"))).alias("party")
    offered = spread_join(offered, parties, ["city"], ["listing_id"]).select("listing_id", "price_per_night", "city", fits)
    offered = offered.select("listing_id", "price_per_night", F.struct("city", "party").alias("market"))
    offered = ranked(offered, "market", [F.asc("price_per_night"), F.asc("listing_id")]).checkpoint()

    sizes = offered.groupBy("market").agg(F.count("*").alias("size"))
    waiting = spread_join(lost, sizes, ["market"], ["booking_id"]).withColumn("lacks", F.lit(top).cast("long")).checkpoint()
    found, seen, width = [], 0, 4 * top
    while not found or not waiting.isEmpty():
        place = F.explode(F.sequence(F.lit(seen + 1).cast("long"), F.least("size", F.lit(seen + width).cast("long")))).alias("place")
        tried = waiting.select("booking_id", "guest_id", F.col("listing_id").alias("lost"), "arrive", "leave", "market", place)
        tried = spread_join(tried, offered, ["market", "place"], ["booking_id"]).where("listing_id <> lost")
        found.append(mark_free(tried, index, ["booking_id"]).where("free").drop("market", "lost", "free", "place").checkpoint())
        seen, width = seen + width, 4 * width
        got = found[-1].groupBy("booking_id").agg(F.count("*").alias("got"))
        waiting = waiting.join(got, "booking_id", "left").withColumn("lacks", F.col("lacks") - F.coalesce("got", F.lit(0)))
        waiting = waiting.drop("got").where((F.col("lacks") > 0) & (F.col("size") > seen)).checkpoint()

    offers = found[0]
    for more in found[1:]:
        offers = offers.unionByName(more)
    cheapest = Window.partitionBy("booking_id").orderBy("price_per_night", "listing_id")
    price = (F.col("price_per_night") * F.datediff("leave", "arrive")).cast("decimal(20,2)")
    return (
        offers.withColumn("rank", F.row_number().over(cheapest))
        .where(F.col("rank") <= top)
        .select("booking_id", "rank", "guest_id", F.col("listing_id").alias("offered_listing_id"), price.alias("stay_price"))
    )
