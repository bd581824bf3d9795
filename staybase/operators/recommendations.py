"""Stays recommended to each guest, learned from the stays of all guests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staybase.functions.exprs import is_active, is_earning, timestamp_ntz
from staybase.functions.joins import spread_join
from staybase.functions.places import ranked
from staybase.operators.components import guest_listing_components
from staybase.operators.neighbours import closest_listings
from staybase.sources.tables import Tables, work_root

NEIGHBOURS = 20  # how many listings that share its guests speak for a listing
PRIOR_GUESTS = 20  # added to a listing's guests, so that few shared ones prove little
RANKED = 50_000  # stays whose offers one task ranks
TASTE = 0.3  # how much shared guests weigh beside popularity; larger values found fewer later stays


def _alike(shared, guests, other_guests):
    return shared / np.sqrt(other_guests)


def stay_recommendations(t: Tables, learn_before: dt.date, top: int = 10) -> DataFrame:
    """For each guest with an earning booking before ``learn_before``, the ``top`` active listings to stay at next.

    A listing's score is the share of all guests who stayed there, plus what the guest's
    own stays say for it: the share of their guests who stayed there too, taken from the
    ``NEIGHBOURS`` listings that share most guests with each. Listings that the guest is
    linked to by any chain of common guests come before all others, so separate
    markets are not mixed. Equal scores are ranked by id. A guest gets fewer rows only if there
    are fewer active listings without a stay by them.
    """
    work_root(t["booking"].sparkSession)
    known = is_earning() & F.col("guest_id").isNotNull() & (F.col("booking_date") < timestamp_ntz(learn_before))
    stays = t["booking"].where(known & F.col("listing_id").isNotNull()).select("guest_id", "listing_id").distinct().checkpoint()
    active = t["listing"].where(is_active()).select("listing_id").distinct()
    guests = stays.groupBy("guest_id").agg(F.count("*").alias("stays"))
    nodes = guest_listing_components({"booking": stays}).select("node_kind", "node_id", F.col("component_id").alias("market"))

    everyone, all_stays = guests.agg(F.count("*"), F.sum("stays")).first()
    popular = (
        active.join(stays.groupBy("listing_id").agg(F.count("*").alias("visitors")), "listing_id", "left")
        .join(nodes.where("node_kind = 'listing'").select(F.col("node_id").alias("listing_id"), "market"), "listing_id", "left")
        .select("listing_id", F.coalesce("visitors", F.lit(0)).alias("visitors"), "market")
        .checkpoint()
    )
    order = [F.desc("visitors"), F.asc("listing_id")]
    linked = ranked(popular.where("market is not null"), "market", order)
    anywhere = ranked(popular.withColumn("world", F.lit(0)), "world", order).drop("world")
    # a guest's stays can take that many of the first places; where the market has as many, no others are needed
    own = nodes.where("node_kind = 'guest'").select(F.col("node_id").alias("guest_id"), F.col("market").alias("own"))
    wanted = guests.join(own, "guest_id").withColumn("places", F.col("stays") + top)
    sizes = linked.groupBy(F.col("market").alias("own")).agg(F.count("*").alias("size"))
    wanted = spread_join(wanted, sizes, ["own"], ["guest_id"], "left")
    place = F.explode(F.sequence(F.lit(1), F.col("places"))).alias("place")
    in_market = wanted.where("size is not null").select("guest_id", "stays", "own", F.col("own").alias("market"), place)
    elsewhere = wanted.where("size is null or size < places").select("guest_id", "stays", "own", place)
    by_rank = spread_join(in_market, linked, ["market", "place"], ["guest_id"]).unionByName(spread_join(elsewhere, anywhere, ["place"], ["guest_id"]))

    # what a stay at a listing speaks for, and the listing itself, which its guests are not offered again
    near = closest_listings(stays, _alike, NEIGHBOURS, others=active).select("listing_id", "other", "shared_guests", F.col("other_guests").alias("visitors"))
    itself = stays.groupBy("listing_id").agg(F.count("*").alias("guests"))
    near = near.unionByName(itself.select("listing_id", F.col("listing_id").alias("other"), F.lit(0).alias("shared_guests"), F.lit(0).alias("visitors")))
    offer = F.struct(F.col("other").alias("offer"), F.col("shared_guests").cast("int").alias("shared"), F.col("visitors").cast("int").alias("visitors"))
    near = near.groupBy("listing_id").agg(F.collect_list(offer).alias("near")).join(itself, "listing_id")
    by_taste = spread_join(stays.join(guests, "guest_id"), near, ["listing_id"], ["guest_id"], salts=4)

    # offers are many, so they reach their guests as arrays of numbers and are taken apart there
    fields = ("offer", "shared", "visitors")
    by_taste = by_taste.select("guest_id", "stays", F.lit(True).alias("linked"), F.col("listing_id").alias("stay"), "guests", *[F.col(f"near.{c}").alias(c) for c in fields])
    linked = F.coalesce(F.col("market") == F.col("own"), F.lit(False)).alias("linked")
    ranks = [F.array(c).alias(k) for k, c in zip(fields, ("listing_id", F.lit(0), F.col("visitors").cast("int")), strict=True)]
    offers = by_taste.unionByName(by_rank.select("guest_id", "stays", linked, *ranks), allowMissingColumns=True)
    offers = offers.repartition(8 + (all_stays or 0) // RANKED, "guest_id")
    said = F.coalesce(F.col("shared") / (F.col("guests") + PRIOR_GUESTS), F.lit(0.0))
    offers = (
        offers.select("guest_id", "stays", "linked", "stay", "guests", F.inline(F.arrays_zip(*fields)))
        .groupBy("guest_id", "stays", F.col("offer").alias("listing_id"))
        .agg(F.max("linked").alias("linked"), F.max("visitors").alias("visitors"), F.sum(said).alias("said"), F.bool_or(F.col("offer") == F.col("stay")).alias("taken"))
        .where(~F.coalesce("taken", F.lit(False)))
    )
    score = F.col("visitors") / F.lit(max(everyone, 1)) + TASTE * F.col("said") / F.col("stays")
    best = Window.partitionBy("guest_id").orderBy(F.desc("linked"), F.desc("score"), "listing_id")
    return (
        offers.select("guest_id", "listing_id", "linked", score.alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("guest_id", "rank", "listing_id")
    )
