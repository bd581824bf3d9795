"""SimHash fingerprints of documents and the search for those within a Hamming radius."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staybase.functions.joins import spread_join
from staybase.llm.corpus import id_key, id_of, read_documents, whole_text
from staybase.llm.tokens import gather, slices
from staybase.sources.tables import work_root

BITS = 256
BUCKET_BITS = 16
SIMILARITY = 0.8
RECALL = 0.99
STEP = 1 << 13
TILE = 2048
BLOCK = 16
ASKED_AT_ONCE = 1 << 20
CANDIDATES = 1 << 18
_signs: dict[int, np.ndarray] = {}


def signs() -> np.ndarray:
    """A fixed random vector of ``BITS`` signs for each hash bucket, kept by each Python worker."""
    if BITS not in _signs:
        draw = np.random.Generator(np.random.Philox(20)).integers(0, 2, (1 << BUCKET_BITS, BITS), np.int8)
        _signs[BITS] = draw * np.int8(2) - np.int8(1)
    return _signs[BITS]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and where those of each text begin and end. ASCII case doesn't count."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    offsets = words.offsets.to_numpy().astype(np.int64)
    found = words.values.slice(offsets[0], offsets[-1] - offsets[0])
    is_word = pc.not_equal(found, "").to_numpy(zero_copy_only=False)  # white space at the ends leaves empty strings
    coded = found.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    bounds = np.concatenate([[0], np.cumsum(is_word)])[offsets - offsets[0]]
    return hashes[coded.indices.to_numpy()[is_word]], bounds


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of neighbouring words, and where those of each text begin and end.

    The first word is paired with the start of the text.
    """
    word, bounds = word_hashes(texts)
    before = np.concatenate([[np.uint64(0)], word[:-1]]) if len(word) else word
    before[bounds[:-1][np.diff(bounds) > 0]] = 0
    pair = (word ^ (before * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return pair ^ (pair >> np.uint64(32)), bounds


def simhash(texts: pa.Array) -> np.ndarray:
    """One row of ``BITS`` / 8 bytes per text.

    Each word pair votes on every bit with the signs that its hash names, repeats
    counting again, and a bit is set if its votes are above zero. A second
    part of the hash may turn all signs of a pair round, so that unlike pairs which
    share signs cancel out. The signs of the first bucket, at half weight, decide ties
    and are all there is for an empty text.
    """
    hashes, bounds = terms(texts)
    bucket = (hashes & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)
    weight = np.where(hashes >> np.uint64(40) & np.uint64(1), 1, -1).astype(np.float32)
    votes, table = np.empty((len(texts), BITS), np.float32), signs()
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        total = table[0] * np.float32(0.5)
        for k in range(a, b, STEP):
            part = slice(k, min(k + STEP, b))
            total = total + weight[part] @ table[bucket[part]].astype(np.float32)
        votes[i] = total
    return np.packbits(votes > 0, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of two texts' word pairs as their fingerprints tell it: 1 for equal ones, 0 for unrelated."""
    far = np.bitwise_count(a ^ b).sum(1) / BITS
    return np.clip(np.cos(np.pi * far), 0, 1)


def in_order(docs: DataFrame) -> DataFrame:
    """Deal out documents in runs of neighbouring ids, each with the first document of the next run.

    Every task gets whole runs in order, so it sees each document together with
    the next one. After the last document comes the first. Returns columns run,
    ahead (true for the copy that the next run begins with), id and text.
    """
    spark = docs.sparkSession
    rows = docs.select(id_key().alias("id"), whole_text().alias("text"))
    runs = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = [i / runs for i in range(1, runs)]
    found = rows.agg(F.min("id"), F.percentile_approx("id", share, 20 * runs)).first()
    if found[0] is None:
        return rows.select(F.lit(0).alias("run"), F.lit(False).alias("ahead"), "id", "text")
    starts = sorted({found[0], *found[1]})

    def run_of(low: int, high: int) -> Column:
        """The last run that starts at or before the id, by halving."""
        if high - low == 1:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col("id") < starts[middle], run_of(low, middle)).otherwise(run_of(middle, high))

    before = F.pmod(F.col("run") - 1, F.lit(len(starts)))
    copies = F.when(
        F.col("id").isin(starts),
        F.array(F.struct("run", F.lit(False).alias("ahead")), F.struct(before.alias("run"), F.lit(True).alias("ahead"))),
    ).otherwise(F.array(F.struct("run", F.lit(False).alias("ahead"))))
    dealt = rows.withColumn("run", run_of(0, len(starts))).select(F.explode(copies).alias("at"), "id", "text")
    ordered = dealt.select("at.*", "id", "text").repartition("run")
    return ordered.sortWithinPartitions("run", "ahead", "id", F.xxhash64("text"))


PRINTS = (
    "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document, and the document with its second half replaced by the next one's start."""
    last = None
    for batch in slices(batches, "text", 1000):
        rows = pa.Table.from_batches([last, batch] if last is not None else [batch]).combine_chunks()
        last = batch.slice(len(batch) - 1)
        run, ahead = rows["run"].to_numpy(), rows["ahead"].to_numpy()
        # A document's next row is the next document; rows after the first that looks ahead are copies of it.
        paired = np.flatnonzero(~ahead[:-1] & (run[1:] == run[:-1]))
        if not len(paired):
            continue
        texts, edited = rows["text"].to_pylist(), []
        for i in paired:
            keep = len(texts[i]) - len(texts[i]) // 2
            edited.append(texts[i][:keep] + texts[i + 1][: len(texts[i]) - keep])
        own, new = simhash(rows["text"].combine_chunks()), simhash(pa.array(edited, pa.string()))
        yield pa.RecordBatch.from_arrays(
            [
                rows["id"].combine_chunks().take(pa.array(paired)),
                pa.array([len(texts[i]) for i in paired], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                pa.array([own[i].tobytes().hex() for i in paired]),
                pa.array([x.tobytes().hex() for x in new]),
                pa.array(likeness(own[paired], new)),
                pa.array(likeness(own[paired], own[paired + 1])),
            ],
            names=[x.split()[0] for x in PRINTS.split(", ")],
        )


def radius_for(similarity: float, recall: float = RECALL) -> int:
    """How many bits apart to search, to find ``recall`` of the copies that are just similar enough.

    ``similarity`` is that of the sets of five-word runs, with single words replaced all
    over the text. Each such word changes five runs but only two word pairs; the angle
    between the texts' pairs is the chance that a bit differs.
    """
    replaced = (1 - similarity) / (1 + similarity) / 5
    apart = math.acos(1 - 2 * replaced) / math.pi
    return math.ceil(BITS * apart + NormalDist().inv_cdf(recall) * math.sqrt(BITS * apart * (1 - apart)))


RADIUS = radius_for(SIMILARITY)


class BlockTables:
    """Fingerprints in one table for each of their blocks of ``BLOCK`` bits, sorted by that block.

    Two fingerprints within a radius have a block in which they differ by at most radius / number
    of blocks bits. So those around a fingerprint are found under the keys near its own blocks.
    """

    def __init__(self, prints: np.ndarray, radius: int):
        self.radius, self.words = radius, np.ascontiguousarray(prints.view(np.uint64).T)
        blocks = prints.view(np.uint16)
        flips = [sum(1 << b for b in bits) for n in range(radius // blocks.shape[1] + 1) for bits in combinations(range(BLOCK), n)]
        self.flips = np.array(flips, np.uint16)
        self.rows = np.argsort(blocks, axis=0, kind="stable")
        upto = [np.cumsum(np.bincount(column, minlength=1 << BLOCK)) for column in blocks.T]
        self.bounds = [np.append(0, x) for x in upto]

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of one of ``prints`` and one in the tables within the radius: both rows and the distance."""
        words, pairs = np.ascontiguousarray(prints.view(np.uint64).T), [np.zeros((3, 0), np.int64)]
        for block, rows, bounds in zip(prints.view(np.uint16).T, self.rows.T, self.bounds, strict=True):
            keys = (block[:, None] ^ self.flips).ravel()
            first = bounds.take(keys)
            found = bounds[1:].take(keys) - first
            hit = np.flatnonzero(found)
            for part in np.split(hit, np.flatnonzero(np.diff(np.cumsum(found[hit]) // CANDIDATES)) + 1):
                own = np.repeat(part // len(self.flips), found[part])
                other = rows[gather(first[part], found[part])]
                apart = np.zeros(len(own), np.int32)
                for a, b in zip(words, self.words, strict=True):  # most are too far apart after a part of their bits
                    apart += np.bitwise_count(a.take(own) ^ b.take(other))
                    close = np.flatnonzero(apart <= self.radius)
                    own, other, apart = own.take(close), other.take(close), apart.take(close)
                pairs.append(np.stack([own, other, apart]))
        return tuple(np.unique(np.concatenate(pairs, axis=1), axis=1))


def within_radius(prints: DataFrame, asked: Column, radius: int = RADIUS, at_once: int = ASKED_AT_ONCE) -> DataFrame:
    """All fingerprints within ``radius`` bits of each one asked for, itself included.

    ``prints`` has id and fingerprint. Returns pairs of distinct fingerprints, fingerprint
    (asked for) and near, with their distance and n, how many documents have the near one.

    At most about ``at_once`` of those asked for, 32 bytes each, are sent to all tasks at a time, which
    look up all others in tables keyed by blocks of bits. That compares 3 % of all pairs at the default radius.
    """
    spark = prints.sparkSession
    part = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20))
    distinct = prints.groupBy("fingerprint").agg(F.count("*").alias("n"), F.max(asked).alias("asked"))
    distinct = distinct.select("fingerprint", F.unhex("fingerprint").alias("bits"), "n", "asked", part.alias("part")).checkpoint()
    parts = -(-distinct.where("asked").count() // at_once)
    packed = lambda bits: np.frombuffer(b"".join(bits.to_pylist()), np.uint8).reshape(-1, BITS // 8)

    def search(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = shared.value
            tables = BlockTables(queries, radius)
            for batch in batches:
                for at in range(0, len(batch), TILE):
                    tile = batch.slice(at, TILE)
                    near, query, distance = tables.near(packed(tile["bits"]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([queries[q].tobytes().hex() for q in query], pa.string()),
                            tile["fingerprint"].take(pa.array(near)),
                            pa.array(distance, pa.int32()),
                            tile["n"].take(pa.array(near)),
                        ],
                        names=["fingerprint", "near", "distance", "n"],
                    )

        return run

    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # small rows that take long
    rows, pairs = distinct.select("fingerprint", "bits", "n").repartition(tasks, "fingerprint"), "fingerprint string, near string, distance int, n long"
    found = spark.createDataFrame([], pairs)
    for k in range(parts):
        wanted = distinct.where(F.col("asked") & (F.col("part") % parts == k)).select("bits").toArrow()["bits"]
        found = found.unionByName(rows.mapInArrow(search(spark.sparkContext.broadcast(packed(wanted))), pairs))
    return found


def near_documents(prints: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """Which other documents are within ``radius`` bits of each one asked for: id, near_id and distance."""
    holders = prints.select(F.col("fingerprint").alias("near"), F.col("id").alias("near_id"))
    pairs = within_radius(prints, asked, radius).select("fingerprint", "near", "distance")
    near = prints.where(asked).select("id", "fingerprint").join(pairs, "fingerprint").join(holders, "near")
    return near.where("id <> near_id").select("id", "near_id", "distance")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the ``documents`` table and of an edited copy of each text.

    For every twentieth id, n_near tells how many documents are within ``RADIUS`` bits. A missing
    text counts as empty and has a fingerprint of its own; rows that repeat an id follow
    each other in the order of a hash of their texts. An empty table gives an empty result.
    """
    work_root(spark)
    prints = in_order(read_documents(spark, root)).mapInArrow(compare_neighbours, PRINTS).checkpoint()
    near = within_radius(prints, F.col("id") % 20 == 0).groupBy("fingerprint").agg(F.sum("n").alias("n_near"))
    return (
        spread_join(prints, near, ["fingerprint"], ["id"], "left")
        .withColumn("doc_id", id_of("id"))
        .select("doc_id", *[x.split()[0] for x in PRINTS.split(", ")[1:]], F.when(F.col("id") % 20 == 0, F.col("n_near")).alias("n_near"))
    )
