"""Resolves double bookings ahead: who keeps a listing, who moves, and who is left without one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybase.sources.tables import Tables, facts, work_root

ACCEPTING = ("Available", "Booked")


def _nights() -> Column:
    return F.explode(F.sequence("check_in_date", F.date_sub("check_out_date", 1))).alias("night")


def place_in_order(wanted: DataFrame, taken: DataFrame) -> DataFrame:
    """Give each stay in turn the lowest of its listings where it shares no night with a stay placed before.

    ``wanted`` has a row per stay and listing that it may go to: booking_id, turn (any
    type with an order, different for every stay), check_in_date, check_out_date and listing_id.
    ``taken`` has the stays that are there already. Returns booking_id and listing_id of the stays placed.

    The stays aren't gone through one by one. In each round every stay takes its lowest
    listing if no earlier one still wants that listing for any of these nights; then
    nobody can come before it. Stays that clash with a placed one lose the listing, so rounds
    are few even where thousands clash. All work is by listing and night, so no task
    holds all stays of a busy listing.
    """
    work_root(wanted.sparkSession)
    stay = ["booking_id", "turn", "check_in_date", "check_out_date"]
    placed = None
    blocked = taken.select("listing_id", _nights()).distinct()
    while True:
        nights = wanted.select("booking_id", "listing_id", _nights())
        lost = nights.join(blocked, ["listing_id", "night"], "left_semi").select("booking_id", "listing_id").distinct()
        wanted = wanted.join(lost, ["booking_id", "listing_id"], "left_anti").checkpoint()
        if wanted.isEmpty():
            return placed if placed is not None else wanted.select("booking_id", "listing_id")
        nights = wanted.select("booking_id", "listing_id", "turn", _nights())
        first = nights.groupBy("listing_id", "night").agg(F.min("turn").alias("first"))
        in_front = (
            nights.join(first, ["listing_id", "night"])
            .groupBy("booking_id", "listing_id")
            .agg(F.bool_and(F.col("turn") == F.col("first")).alias("in_front"))
        )
        lowest = in_front.groupBy("booking_id").agg(F.min(F.struct("listing_id", "in_front")).alias("lowest"))
        now = lowest.where("lowest.in_front").select("booking_id", "lowest.listing_id")
        now = now.join(wanted, ["booking_id", "listing_id"]).select(*stay, "listing_id").checkpoint()
        blocked = now.select("listing_id", _nights())
        wanted = wanted.join(now.select("booking_id"), "booking_id", "left_anti")
        now = now.select("booking_id", "listing_id")
        placed = now if placed is None else placed.unionByName(now)


def double_booking_moves(t: Tables, as_of: dt.date) -> DataFrame:
    """Every confirmed stay that has to leave its listing, with the one it moves to, NULL if none fits.

    Stays that have begun by ``as_of`` keep their listing, then others do in the order in which they were
    booked, as long as they share no night with one that keeps it. Those left over move, in
    the same order, to the lowest free listing of the same property that takes their party.
    """
    coming = (F.col("booking_status") == "Confirmed") & (F.col("check_out_date") > F.greatest("check_in_date", F.lit(as_of)))
    columns = ["booking_id", "listing_id", "check_in_date", "check_out_date", "booking_date", "no_of_guests"]
    stays = facts(t, "booking", columns, coming).withColumn("turn", F.struct("booking_date", "booking_id")).drop("booking_date")
    work_root(stays.sparkSession)
    stays = stays.checkpoint()
    begun = F.col("check_in_date") < F.lit(as_of)
    keeping = place_in_order(stays.where(~begun).drop("no_of_guests"), stays.where(begun)).select("booking_id")
    left_over = stays.where(~begun).join(keeping, "booking_id", "left_anti").checkpoint()
    staying = stays.join(left_over.select("booking_id"), "booking_id", "left_anti")

    listing = facts(t, "listing", ["listing_id", "property_id", "availability_status", "max_guests"])
    homes = listing.select(F.col("listing_id").alias("booked"), "property_id")
    others = listing.where(F.col("availability_status").isin(*ACCEPTING)).drop("availability_status")
    wanted = (
        left_over.withColumnRenamed("listing_id", "booked")
        .join(homes, "booked")
        .join(others, "property_id")
        .where("max_guests >= no_of_guests")
        .select("booking_id", "turn", "check_in_date", "check_out_date", "listing_id")
    )
    moved = place_in_order(wanted, staying).withColumnRenamed("listing_id", "new_listing_id")
    return left_over.select("booking_id", "listing_id").join(moved, "booking_id", "left")


def apply_moves(booking: DataFrame, moves: DataFrame) -> DataFrame:
    """All rows of the booking table, with the new listing of every stay that moves."""
    new = moves.where("new_listing_id is not null").select("booking_id", "new_listing_id")
    listing = F.coalesce("new_listing_id", "listing_id").alias("listing_id")
    return booking.join(new, "booking_id", "left").select(*[listing if c == "listing_id" else c for c in booking.columns])
