"""Which bookings a user may see: guests their own, hosts those of their listings, admins all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybase.functions.joins import spread_join
from staybase.sources.tables import Tables, facts

ROLES = ("guest", "host", "admins")


def visible_bookings(t: Tables) -> DataFrame:
    """For every user, how many bookings they may see and the sum of their amounts.

    Roles add up, and a booking seen through two of them counts once: bookings are
    summed by guest and by host, those of a guest in their own listing apart, and each user
    gets the sums of their roles. So no booking is repeated for every admin, and a host's
    or guest's bookings are one row per task before they are shuffled.
    """
    booking = facts(t, "booking", ["booking_id", "guest_id", "listing_id", "total_amount"])
    hosts = t["listing"].select("listing_id", "property_id").join(t["property"].select("property_id", "host_id"), "property_id")
    by_listing = booking.groupBy("guest_id", "listing_id").agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    hosted = spread_join(by_listing, hosts.select("listing_id", "host_id").distinct(), ["listing_id"], ["guest_id"], "left")
    own = F.struct(F.col("guest_id").alias("user_id"), F.lit("both").alias("seen_as"))
    apart = [F.struct(F.col(c).alias("user_id"), F.lit(role).alias("seen_as")) for c, role in (("guest_id", "guest"), ("host_id", "host"))]
    seen = F.when(F.col("guest_id") == F.col("host_id"), F.array(own)).otherwise(F.array(*apart))
    sums = [F.sum("n").alias("n"), F.sum("amount").alias("amount")]
    by_user = hosted.select(F.explode(seen).alias("by"), "n", "amount").select("by.*", "n", "amount").where("user_id is not null")
    by_user = by_user.groupBy("user_id", "seen_as").agg(*sums)
    everything = by_listing.agg(*sums).select(F.lit("admins").alias("seen_as"), "n", "amount")

    users = t["users"].select("user_id").distinct()
    for role in ROLES:
        users = users.join(t[role].select("user_id", F.lit(True).alias(role)).distinct(), "user_id", "left")
    plain = users.where("admins is null").join(by_user, "user_id", "left")
    may = F.when(F.col("seen_as") == "both", F.col("guest") | F.col("host"))
    may = may.when(F.col("seen_as") == "guest", F.col("guest")).when(F.col("seen_as") == "host", F.col("host"))
    admins = users.where("admins").withColumn("seen_as", F.lit("admins")).join(everything, "seen_as")
    return (
        plain.select("user_id", *[F.when(may, F.col(c)).alias(c) for c in ("n", "amount")])
        .unionByName(admins.select("user_id", "n", "amount"))
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("visible_bookings"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("visible_amount"),
        )
    )


def bookings_seen_by(t: Tables, user_id: int) -> DataFrame:
    """The distinct bookings that one user may see, with all columns; none for an unknown user.

    The user's roles are looked up first. The rule then reaches the scan as a filter on the guest,
    or as a join with the few listings of the host.
    """
    has = lambda name: not t[name].where(F.col("user_id") == user_id).isEmpty()
    booking = t["booking"]
    roles = [role for role in ROLES if has("users") and has(role)]
    if "admins" in roles:
        return booking.distinct()
    seen = booking.limit(0)
    if "guest" in roles:
        seen = booking.where(F.col("guest_id") == user_id)
    if "host" in roles:
        owned = t["property"].where(F.col("host_id") == user_id).select("property_id")
        listings = t["listing"].join(owned, "property_id", "left_semi").select("listing_id")
        seen = seen.unionByName(booking.join(listings, "listing_id", "left_semi"))
    return seen.distinct()
