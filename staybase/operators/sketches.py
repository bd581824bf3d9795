"""Approximate aggregates with bounded state per group.

Each is a mergeable aggregate, so partial results combine map-side and the
busiest listing or city never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybase.sources.tables import Tables, facts

# HLL sketch size (log2 of the number of buckets): ~0.8% relative error on
# large groups. Small groups stay in the sketch's exact list and set modes.
HLL_LG_K = 14


def approx_distinct_guests(t: Tables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct non-NULL guests per listing, from an HLL sketch per listing."""
    return (
        t["booking"]
        .where(F.col("guest_id").isNotNull())
        .groupBy("listing_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("guest_id", lg_k)).cast("bigint").alias("guests_estimate"))
    )


def approx_city_price_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of nightly price per city, all listings.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per city; its rank
    error is at most ``n / accuracy``.
    """
    priced = (
        t["listing"]
        .where(F.col("price_per_night").isNotNull())
        .select("property_id", "price_per_night")
        .join(t["property"].select("property_id", "city"), "property_id")
    )
    q = F.percentile_approx(F.col("price_per_night").cast("double"), [0.5, 0.9], accuracy)
    return priced.groupBy("city").agg(F.count(F.lit(1)).alias("listings"), q.alias("q")).select(
        "city", "listings", F.col("q")[0].alias("median_price"), F.col("q")[1].alias("p90_price")
    )


def approx_top_listings(t: Tables, share: float = 0.01) -> DataFrame:
    """Listings holding at least ``share`` of all distinct bookings, with their counts.

    The counts are exact: bookings are de-duplicated on (booking_id,
    listing_id) and counted per listing with partial aggregation, which
    already touches each booking once; a heavy hitter is a single row
    after the map side. The threshold comes from the total of the same counts.
    """
    per_listing = (
        facts(t, "booking", ["booking_id", "listing_id"])
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("bookings_estimate"))
    )
    total = per_listing.agg(F.sum("bookings_estimate")).scalar()
    return (
        per_listing.where(F.col("bookings_estimate") >= total * F.lit(share))
        .select("listing_id", F.col("bookings_estimate").cast("bigint").alias("bookings_estimate"))
    )
