"""Listings compared with others: those that share their guests and those around them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staybase.functions.exprs import is_active, is_earning, ratio2
from staybase.functions.joins import spread_join
from staybase.sources.tables import Tables, work_root

EARTH_KM = 6371.0
SMALLEST_KM = 0.001  # smaller cells aren't cut further
CROWD = 100_000  # a guest with more stays than this forms no pairs for the listings where it is the busiest
BLOCK = 4_000_000  # pairs that a task forms at a time

Alike = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
PAIRS = pa.schema([(c, pa.int64()) for c in ("listing_id", "guests", "other", "other_guests", "shared_guests")] + [("alike", pa.float64())])
SIDES = (("a", "listing_id", "guests"), ("b", "other", "other_guests"))


def earning_visits(t: Tables) -> DataFrame:
    """Which guest stayed at which known listing, once each."""
    return (
        t["booking"]
        .where(is_earning() & F.col("guest_id").isNotNull())
        .select("guest_id", "listing_id")
        .distinct()
        .join(t["listing"].select("listing_id"), "listing_id", "left_semi")
    )


def listings_sharing_guests(visits: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every two listings that at least two guests stayed at: a, b and shared_guests.

    ``visits`` has distinct rows of guest_id and listing_id; ``a`` and ``b`` hold a listing_id
    and its number of guests, and a's id is the smaller.
    """
    sides = (F.struct(F.col(x).alias("listing_id"), F.col(n).alias("guests")).alias(side) for side, x, n in SIDES)
    return _compared(visits, crowd=crowd).select(*sides, "shared_guests")


def closest_listings(visits: DataFrame, alike: Alike, top: int, others: DataFrame | None = None, crowd: int = CROWD) -> DataFrame:
    """For each listing the ``top`` others most ``alike`` of those that share at least two guests with it.

    ``alike`` takes the shared guests, the listing's guests and the other's guests, as arrays. Equal
    ones are ranked by the other's id. ``others`` names the listings that may be found; all by default.
    """
    rank = F.row_number().over(Window.partitionBy("listing_id").orderBy(F.desc("alike"), "other"))
    return _compared(visits, alike, top, others, crowd).withColumn("rank", rank).where(F.col("rank") <= top)


def _compared(visits: DataFrame, alike: Alike | None = None, top: int = 0, others: DataFrame | None = None, crowd: int = CROWD) -> DataFrame:
    """Count the guests that listings share, in tiles of one group of listings against another.

    Pairs of listings are counted where they are formed and are never shuffled, since most share one guest only:
    a tile gives the pairs that share two or, with ``alike``, the ``top`` of each listing in it.
    What is shuffled are the visits, once for each tile that they belong to.

    A guest with more than ``crowd`` stays, such as an agency that books everywhere, would
    form too many pairs. So each listing leaves out its busiest guest if that is one. No pair is
    lost by that: of two shared guests the less busy one is left out by neither listing. The
    guests left out are looked up afterwards for the pairs formed by others.
    """
    work_root(visits.sparkSession)
    busy = visits.groupBy("guest_id").agg(F.count("*").alias("stays")).where(F.col("stays") > crowd)
    left_out = F.max(F.when(F.col("stays").isNotNull(), F.struct("stays", "guest_id")))["guest_id"].alias("left_out")
    listings = (
        visits.join(F.broadcast(busy), "guest_id", "left")
        .groupBy("listing_id")
        .agg(F.collect_list("guest_id").alias("guest_ids"), left_out)
        .checkpoint()
    )
    total = listings.agg(F.sum(F.size("guest_ids"))).first()[0] or 0
    down = max(min(16, 1 + total // 50_000), total // 4_000_000)
    across = max(min(4, 1 + total // 500_000), total // 12_000_000)
    row, column = (F.pmod(F.xxhash64(F.lit(side), "listing_id"), F.lit(n)) for side, n in (("row", down), ("column", across)))
    found = listings if others is None else listings.join(others, "listing_id", "left_semi")
    rows = listings.select("*", F.lit(True).alias("is_row"), F.explode(F.transform(F.sequence(F.lit(0), F.lit(across - 1)), lambda c: row * across + c)).alias("tile"))
    columns = found.select("*", F.lit(False).alias("is_row"), F.explode(F.transform(F.sequence(F.lit(0), F.lit(down - 1)), lambda r: r * across + column)).alias("tile"))

    def compare(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_shared_in_tile(tile, alike, top)), PAIRS)

    # more partitions than tiles, so that few tasks get two of them
    return rows.unionByName(columns).repartition(3 * down * across, "tile").groupBy("tile").applyInArrow(compare, ", ".join(f"{f.name} {'double' if f.name == 'alike' else 'long'}" for f in PAIRS))


def _shared_in_tile(tile: pa.Table, alike: Alike | None, top: int) -> Iterator[pa.RecordBatch]:
    """The pairs of a tile's row listings and column listings with at least two shared guests."""
    is_row = tile["is_row"].to_numpy()
    ids, sizes, lefts, at, guests = [], [], [], [], []
    for side in (is_row, ~is_row):
        part = tile.filter(pa.array(side)).combine_chunks()
        ids.append(part["listing_id"].to_numpy())
        sizes.append(pc.list_value_length(part["guest_ids"]).to_numpy().astype(np.int64))
        at.append(np.repeat(np.arange(len(part)), sizes[-1]))
        guests.append(pc.list_flatten(part["guest_ids"]).to_numpy())
        lefts.append((part["left_out"].is_valid().to_numpy(), part["left_out"].fill_null(0).to_numpy()))
    if not len(ids[0]) or not len(ids[1]):
        return

    # which listings the guests left out stayed at; the last line is for listings that leave out none
    crowd = np.unique(np.concatenate([guest[known] for known, guest in lefts]))
    stayed, left = [], []
    for side, (known, guest) in enumerate(lefts):
        stayed.append(np.zeros((len(crowd) + 1, len(ids[side])), bool))
        left.append(np.where(known, np.searchsorted(crowd, guest), len(crowd)))
        if len(crowd):
            of_crowd = np.isin(guests[side], crowd)
            stayed[side][np.searchsorted(crowd, guests[side][of_crowd]), at[side][of_crowd]] = True
            formed = ~(known[at[side]] & (guests[side] == guest[at[side]]))
            at[side], guests[side] = at[side][formed], guests[side][formed]

    order = np.argsort(guests[1])
    stays_at = at[1][order]
    known, first, stays = np.unique(guests[1][order], return_index=True, return_counts=True)
    place = np.searchsorted(known, guests[0])
    met = np.append(known, 0)[place] == guests[0]
    met &= place < len(known)
    at_row, first, stays = at[0][met], first[place[met]], stays[place[met]]
    ends = np.append(0, np.cumsum(stays))
    begin = 0
    while begin < len(at_row):
        # whole rows, as many as form a block of pairs at most, but at least one
        fits = np.searchsorted(ends, ends[begin] + BLOCK, "right") - 1
        end = fits if fits == len(at_row) else np.searchsorted(at_row, at_row[fits], "left")
        if end <= begin:
            end = np.searchsorted(at_row, at_row[begin], "right")
        n = stays[begin:end]
        column = stays_at[np.arange(ends[end] - ends[begin]) + np.repeat(first[begin:end] - ends[begin:end] + ends[begin], n)]
        pair = np.sort(np.repeat(at_row[begin:end] * len(ids[1]), n) + column)
        begin = end
        starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        shared = np.diff(np.append(starts, len(pair)))
        if not len(crowd):
            starts, shared = starts[shared > 1], shared[shared > 1]
        a, b = np.divmod(pair[starts], len(ids[1]))
        if len(crowd):
            shared = shared + stayed[1][left[0][a], b] + (stayed[0][left[1][b], a] & (left[0][a] != left[1][b]))
        keep = (shared > 1) & ((ids[0][a] < ids[1][b]) if alike is None else (ids[0][a] != ids[1][b]))
        a, b, shared = a[keep], b[keep], shared[keep]
        score = np.zeros(len(a)) if alike is None else alike(shared, sizes[0][a], sizes[1][b])
        if alike is not None and len(a):
            # first all that are as good as the last one wanted, then those sorted with their ids
            falling = a - score / (2 * score.max())
            _, start, n = np.unique(a, return_index=True, return_counts=True)
            keep = falling <= np.repeat(np.sort(falling)[start + np.minimum(n, top) - 1], n)
            a, b, shared, score = a[keep], b[keep], shared[keep], score[keep]
            order = np.lexsort((ids[1][b], -score, a))
            _, start, n = np.unique(a, return_index=True, return_counts=True)
            order = order[np.arange(len(a)) - np.repeat(start, n) < top]
            a, b, shared, score = a[order], b[order], shared[order], score[order]
        yield pa.record_batch([ids[0][a], sizes[0][a], ids[1][b], sizes[1][b], shared, score], schema=PAIRS)


def _jaccard(shared, guests, other_guests):
    return shared / (guests + other_guests - shared)


def similar_listings(t: Tables, top: int = 5) -> DataFrame:
    """For each listing the ``top`` others that share most of its guests, and at least two.

    Guests count once per listing. ``similarity`` is the number of guests of both
    listings over the number of guests of either; equal ones are ranked by id.
    """
    found = closest_listings(earning_visits(t), _jaccard, top)
    return found.select("listing_id", "rank", F.col("other").alias("similar_listing_id"), "shared_guests", F.col("alike").alias("similarity"))


def nearby_price_comparison(t: Tables, within_km: float = 100.0, cell_km: float = 5.0, compared: int = 10_000) -> DataFrame:
    """Each active listing's price beside the mean of the active listings of other properties around it.

    Places are points in space and distances are those through the earth, so neither
    the 180th meridian nor the poles are special. Space is cut into small cells. A cell
    that lies wholly within reach of another counts by its totals. Of two cells at the edge of
    the reach, the places are compared one by one if that takes at most ``compared``
    comparisons; otherwise both are cut into halves along each side, again and again. So neither
    a crowded city nor two of them just within reach cost the product of their listings.
    """
    work_root(t["property"].sparkSession)
    reach = 2 * EARTH_KM * math.sin(within_km / (2 * EARTH_KM))
    block = math.ceil((reach + cell_km * math.sqrt(3)) / cell_km)
    lat, lon = (F.radians(F.col(c).cast("double")) for c in ("latitude", "longitude"))
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = (
        t["property"]
        .where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
        .select("property_id", *[(p * EARTH_KM).alias(k) for k, p in point.items()])
    )
    active = t["listing"].where(is_active()).select("listing_id", "property_id", "price_per_night")
    sums = ("n", "priced", "total")
    totals = [F.sum(c).cast("decimal(30,2)").alias(c) for c in sums]
    price = F.col("price_per_night")
    offers = (
        active.groupBy("property_id")
        .agg(F.count("*").alias("n"), F.count(price).alias("priced"), F.coalesce(F.sum(price), F.lit(0)).cast("decimal(30,2)").alias("total"))
        .join(places, "property_id")
        .checkpoint()
    )

    def cell(size: float) -> Column:
        return F.struct(*[F.floor(F.col(k) / size).alias(k) for k in point])

    size = cell_km
    cells = offers.groupBy(cell(size).alias("cell")).agg(*totals, F.count("*").alias("places"))
    asking = cells.select("cell", F.col("places").alias("asking"))
    for k in point:
        around = [F.floor(F.col(f"cell.{k}") / block) + i for i in (-1, 0, 1)]
        asking = asking.withColumn(f"block_{k}", F.explode(F.array(*around)))
    there = cells.select(*[F.floor(F.col(f"cell.{k}") / block).alias(f"block_{k}") for k in point], F.col("cell").alias("other"), "places", *sums)
    pairs = asking.join(there, [f"block_{k}" for k in point])

    # a property isn't near itself, so its own listings go where its cell counts by totals
    near = offers.select("property_id", *[F.lit(0).cast("decimal(30,2)").alias(c) for c in sums])
    distance = F.sqrt(sum((F.col(k) - F.col(f"here_{k}")) ** 2 for k in point))
    while True:
        diagonal = size * math.sqrt(3)
        apart = F.sqrt(sum((F.col(f"cell.{k}") - F.col(f"other.{k}")) ** 2 for k in point)) * size
        pairs = pairs.withColumn("apart", apart).where(F.col("apart") <= reach + diagonal).checkpoint()
        inside = F.col("apart") + diagonal <= reach
        own = F.bool_or(F.col("cell") == F.col("other")).alias("own")
        by_cell = pairs.where(inside).groupBy("cell").agg(*totals, own).select("cell", "own", *[F.col(c).alias(f"cell_{c}") for c in sums])
        counted = spread_join(offers.withColumn("cell", cell(size)), by_cell, ["cell"], ["property_id"])
        others = [(F.col(f"cell_{c}") - F.when(F.col("own"), F.col(c)).otherwise(0)).cast("decimal(30,2)").alias(c) for c in sums]
        near = near.unionByName(counted.select("property_id", *others))

        few = F.col("asking") * F.col("places") <= compared
        if size < SMALLEST_KM:
            few = F.lit(True)
        edge = pairs.where(~inside & few).select("cell", "other")
        here = offers.select(cell(size).alias("cell"), F.col("property_id").alias("here"), *[F.col(k).alias(f"here_{k}") for k in point])
        by_place = (
            edge.join(here, "cell")
            .join(offers.withColumn("other", cell(size)), "other")
            .where((distance <= reach) & (F.col("here") != F.col("property_id")))
            .groupBy(F.col("here").alias("property_id"))
            .agg(*totals)
        )
        near = near.unionByName(by_place)
        crowded = pairs.where(~inside & ~few).select(F.col("cell").alias("from"), F.col("other").alias("to"))
        if crowded.isEmpty():
            break
        halves = offers.groupBy(cell(size).alias("whole"), cell(size / 2).alias("cell")).agg(*totals, F.count("*").alias("places"))
        asking = halves.select(F.col("whole").alias("from"), "cell", F.col("places").alias("asking"))
        pairs = crowded.join(asking, "from").join(halves.withColumnsRenamed({"whole": "to", "cell": "other"}), "to").drop("from", "to")
        size /= 2

    near = near.groupBy("property_id").agg(*totals)
    return active.join(near, "property_id").select(
        "listing_id",
        "price_per_night",
        F.col("n").cast("long").alias("nearby_listings"),
        ratio2(F.col("total"), F.col("priced")).alias("nearby_avg_price"),
    )
