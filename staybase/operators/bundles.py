"""Amenities that listings offer together, in sets of any size."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybase.functions.exprs import is_active
from staybase.sources.tables import Tables, work_root


def amenity_bundles(t: Tables, min_share: float = 0.05) -> DataFrame:
    """Every set of two or more amenity names that at least ``min_share`` of the active listings offer.

    Returns amenities (in order), size, listings and lift: how many times more often they are
    offered together than if each were offered regardless of the others. Sets are found by
    growing prefix trees of the listings' names, one part of the trees a task, so no
    set is tried that isn't frequent. Names count once a listing.
    """
    names = t["listing_amenity"].join(t["amenity"].select("amenity_id", "amenity_name"), "amenity_id").groupBy("listing_id")
    names = names.agg(F.collect_set("amenity_name").alias("items"))
    active = t["listing"].where(is_active()).select("listing_id").distinct().join(names, "listing_id", "left")
    work_root(active.sparkSession)
    baskets = active.select(F.coalesce("items", F.array().cast("array<string>")).alias("items")).checkpoint()
    total = baskets.count()
    found = FPGrowth(itemsCol="items", minSupport=min_share).fit(baskets).freqItemsets
    found = found.select(F.array_sort("items").alias("amenities"), F.size("items").alias("size"), F.col("freq").alias("listings")).checkpoint()
    single = found.where("size = 1").select(F.col("amenities")[0].alias("name"), (F.col("listings") / total).alias("share"))
    by_chance = (
        found.where("size > 1")
        .select("amenities", F.explode("amenities").alias("name"))
        .join(single, "name")
        .groupBy("amenities")
        .agg(F.product("share").alias("by_chance"))
    )
    return found.join(by_chance, "amenities").select("amenities", "size", "listings", (F.col("listings") / total / F.col("by_chance")).alias("lift"))
