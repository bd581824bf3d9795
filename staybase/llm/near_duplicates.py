"""Near-duplicate texts: a Jaccard join on word shingles by a forest of MinHash prefix tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staybase.functions.joins import join_few, spread_join
from staybase.llm.corpus import id_key, id_of, read_documents, salt, whole_text
from staybase.llm.fingerprints import word_hashes
from staybase.llm.tokens import gather, slices
from staybase.sources.tables import fresh_folder, work_root

WORDS = 5
SIMILARITY = 0.8
TREES = 32
DEPTH = 8
RECALL = 0.999
SALTS = 32
TILE_TEXTS = 1000
TILE_SHINGLES = 1_000_000
TEXT_AT_ONCE = 1 << 20

SIGNATURES = "id long, version long, shingles long, content string, prefixes array<long>"
TILES = (
    "id long, version long, leaders array<long>, "
    "tiles array<struct<leader long, block int, low int, high int>>, copies long"
)
LINKS = "id long, root long, n_links long"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text's runs of ``WORDS`` words, and where those of a text begin and end.

    A shorter text is one run; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    lengths = np.diff(bounds)
    runs = np.where(lengths >= WORDS, lengths - WORDS + 1, np.minimum(lengths, 1))
    start = gather(bounds[:-1], runs)
    owner = np.repeat(np.arange(len(texts)), runs)
    run, mix = np.zeros(len(start), np.uint64), np.uint64(0x9E3779B97F4A7C15)
    for k in range(WORDS):
        there = start + k < bounds[1:][owner]
        word = words[np.minimum(start + k, len(words) - 1)] if len(words) else run
        run = np.where(there, (run ^ word) * mix + np.uint64(k + 1), run)
        run ^= run >> np.uint64(31)
    order = np.lexsort((run, owner))
    run, owner = run[order], owner[order]
    new = (np.diff(owner, prepend=-1) != 0) | np.append(True, run[1:] != run[:-1])[: len(run)]
    return run[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])


def sign(depth: int):
    """A function for ``mapInArrow`` that gives each text the first ``depth`` steps of its path in every trie.

    A step is the smallest of the text's shingles in one random order. Texts that
    share a path of k steps in a trie do so with the k-th power of their similarity.
    """
    draw = np.random.Generator(np.random.Philox(8)).integers(0, 2**32, (2, TREES * DEPTH), np.uint32)
    turn, times = draw[0], draw[1] | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", size=TEXT_AT_ONCE):
            shingles, bounds = shingle_sets(batch["text"])
            small = (shingles >> np.uint64(32)).astype(np.uint32)
            content, prefixes = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if a == b:
                    content.append(None)
                    prefixes.append(None)
                    continue
                content.append(xxhash.xxh128_hexdigest(shingles[a:b]))
                least = np.full(TREES * DEPTH, 2**32 - 1, np.uint32)
                for k in range(a, b, 1 << 12):
                    part = small[k : min(b, k + (1 << 12)), None]
                    least = np.minimum(least, ((part ^ turn) * times).min(0))
                paths = least.reshape(TREES, DEPTH)[:, :depth]
                prefixes.append([xxhash.xxh64_intdigest(p.tobytes(), t) - 2**63 for t, p in enumerate(paths)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"], batch["version"], pa.array(np.diff(bounds)),
                    pa.array(content, pa.string()), pa.array(prefixes, pa.list_(pa.int64())),
                ],
                names=[x.split()[0] for x in SIGNATURES.split(", ")],
            )

    return run


def reach(similarity: float, depth: int) -> float:
    """The chance that texts of this similarity share a path of ``depth`` steps in some trie."""
    return 1 - (1 - similarity**depth) ** TREES


def path_depth(similarity: float, recall: float) -> int:
    """The longest paths by which texts that are just similar enough are found with a chance of ``recall``."""
    return max((d for d in range(1, DEPTH + 1) if reach(similarity, d) >= recall), default=1)


def _common(items: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many items each two of ``n`` owners have in common; each owner has an item once."""
    _, code, count = np.unique(items, return_inverse=True, return_counts=True)
    often = count[code] > 1
    code, owner = np.unique(code[often], return_inverse=True)[1], owner[often]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    step = max(1, (1 << 22) // n)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, step):
        a, b = np.searchsorted(code, [first, first + step])
        has = np.zeros((n, step), np.float32)
        has[owner[a:b], code[a:b] - first] = 1
        common += has @ has.T
    return common


def compare(similarity: float):
    """A function for ``applyInArrow`` that verifies all pairs of one tile exactly."""

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        n, ids = len(tile), tile["id"].to_numpy()
        shingles, bounds = shingle_sets(tile["text"].combine_chunks())
        sizes = np.diff(bounds)
        both = _common(shingles, np.repeat(np.arange(n), sizes), n)
        alike = both / np.maximum(sizes[:, None] + sizes - both, 1)
        block = tile["block"].to_numpy()
        across = (block[:, None] != block) | (tile["low"][0].as_py() == tile["high"][0].as_py())
        linked = (alike >= similarity - 1e-6) & across & ~np.eye(n, dtype=bool)
        if not linked.any():
            return pa.table({k: pa.array([], t) for k, t in zip(("id", "root", "n_links"), [pa.int64()] * 3, strict=True)})
        leaders = tile["leaders"].combine_chunks()
        of = np.repeat(np.arange(n), np.diff(leaders.offsets.to_numpy()))
        groups = leaders.flatten().to_numpy()
        earlier = groups < tile["leader"][0].as_py()
        counted = linked & (_common(groups[earlier], of[earlier], n) == 0)
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
        rows = linked.any(1)
        return pa.table(
            {
                "id": ids[rows],
                "root": root[rows],
                "n_links": (counted @ tile["copies"].to_numpy())[rows],
            }
        )

    return run


def _tiles(texts: DataFrame) -> DataFrame:
    """Which texts to compare: id, version, copies, leaders and the tiles that each is in.

    Texts that share a path follow the smallest id among them, their leader, and
    so two that share any path have a leader in common. All followers of a leader
    are compared. They are dealt out to blocks of bounded size and each two blocks
    meet in a tile, so no task gets more than two blocks.
    """
    steps = texts.select("id", "version", "shingles", F.explode("prefixes").alias("path"))
    steps = steps.withColumn("salt", salt("id", SALTS)).repartition("path", "salt")
    path = Window.partitionBy("path")
    shared = (
        steps.groupBy("path", "salt")
        .agg(F.min("id").alias("leader"), F.count("*").alias("n"))
        .withColumns({"leader": F.min("leader").over(path), "n": F.sum("n").over(path)})
        .where("n > 1")
        .drop("n")
    )
    followers = steps.join(shared, ["path", "salt"]).groupBy("id", "version", "leader").agg(F.max("shingles").alias("shingles"))
    blocks = followers.groupBy("leader").agg(
        F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("shingles") / TILE_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id", "version"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        spread_join(followers, blocks, ["leader"], ["id"])
        .withColumn("block", own)
        .select("id", "version", "leader", "block", other.alias("other"))
        .groupBy("id", "version")
        .agg(
            F.sort_array(F.collect_set("leader")).alias("leaders"),
            F.collect_list(
                F.struct("leader", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            ).alias("tiles"),
        )
    )


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id is connected to; ``edges`` has id and root, with root the smaller.

    Each round links every id's larger neighbours to the smallest one (and then the
    smaller ones too), which shortens chains fast and keeps the number of edges.
    """
    work_root(edges.sparkSession)
    edges, before = edges.where("id <> root").distinct().checkpoint(), None
    while True:
        for larger in (True, False):
            ways = edges.select(F.col("id").alias("u"), F.col("root").alias("v"))
            if larger:
                ways = ways.union(edges.select("root", "id"))
            least = ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
            moved = spread_join(ways, least, ["u"], ["v"])
            if larger:
                moved = moved.where("v > u").select(F.col("v").alias("id"), F.col("least").alias("root"))
            else:
                moved = moved.select(F.col("v").alias("id"), F.col("least").alias("root")).union(least)
            edges = moved.where("id <> root").distinct()
        edges = edges.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Classes of documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per
    row of ``docs``: doc_id, class_id (the smallest doc_id that links lead to) and
    n_links (how many other documents it is similar enough to). ASCII case and white
    space don't count. A text without words is similar to none. Rows that share an
    id are one document.

    Documents with equal shingles stand in the search as one. Paths in the tries are
    as long as they can be for texts that are just similar enough to be found with a
    chance of ``recall``, whatever other documents there are. Every candidate is
    verified on the whole shingle sets. Only texts that have a candidate are shuffled for that.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-duplicates")
    texts = docs.select(id_key().alias("id"), whole_text().alias("text")).withColumn("version", F.xxhash64("text"))
    depth = path_depth(similarity, recall)
    texts.mapInArrow(sign(depth), SIGNATURES).write.parquet(f"{folder}/signatures")
    signed = spark.read.schema(SIGNATURES).parquet(f"{folder}/signatures")
    first = F.min(F.struct("id", "version", "shingles", "prefixes")).alias("first")
    alone = signed.where("content is not null").groupBy("content").agg(first, F.count("*").alias("copies"))
    alone.select("content", "first.*", "copies").write.parquet(f"{folder}/alone")
    alone = spark.read.schema(f"{SIGNATURES}, copies long").parquet(f"{folder}/alone")
    _tiles(alone).join(alone.select("id", "version", "copies"), ["id", "version"]).write.parquet(f"{folder}/tiles")
    tiles = spark.read.schema(TILES).parquet(f"{folder}/tiles")
    short = F.xxhash64("id", "version").alias("short")
    compared = join_few(texts.select("*", short), tiles.select(short), ["short"], ["id"], "left_semi").drop("short")
    (
        compared.join(tiles, ["id", "version"])
        .dropDuplicates(["id", "version"])
        .select("id", "version", "copies", "leaders", "text", F.explode("tiles").alias("tile"))
        .select("id", "version", "copies", "leaders", "text", "tile.*")
        .groupBy("leader", "low", "high")
        .applyInArrow(compare(similarity), LINKS)
        .write.parquet(f"{folder}/links")
    )
    links = spark.read.schema(LINKS).parquet(f"{folder}/links")
    classes = (
        alone.select("content", "id", "copies")
        .join(links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left")
        .join(components(links.select("id", "root")), "id", "left")
        .select(
            "content",
            F.coalesce("root", "id").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return spread_join(signed.select("id", "content"), classes, ["content"], ["id"], "left").select(
        id_of("id").alias("doc_id"),
        F.when(F.col("root").isNull(), id_of("id")).otherwise(id_of("root")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates, all columns kept.

    The ids that go are written first: as long as they are few, no text is shuffled to take them out.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "near-copies")
    first = F.bool_or(F.col("doc_id").eqNullSafe(F.col("class_id")))
    near_duplicates(docs).groupBy(id_key().alias("id")).agg(first.alias("first")).where("not first").select("id").write.parquet(path)
    gone = spark.read.schema("id long").parquet(path)
    rows = docs.select(F.struct("*").alias("row"), id_key().alias("id"))
    return join_few(rows, gone, ["id"], ["id"], "left_anti").select("row.*")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """``near_duplicates`` over the ``documents`` table."""
    return near_duplicates(read_documents(spark, root))
