"""Mixing sources to target weights by hash thresholds, without sorting any document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staybase.llm.corpus import WORD, id_key, read_documents, salt, whole_text
from staybase.sources.tables import work_root

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
HASH_BITS = 60
DIGIT_BITS = 12
SALTS = 32


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """How many words a mix should take from each source: source, source_size, target.

    ``sizes`` has source and size rows. The sources in code point order, a missing
    one last, take the ``weights`` in turn and share the total of all sizes. No
    target exceeds ``max_repeats`` times its source; what is above it goes to
    the others by weight. That sharing ends at one common rate of words per unit of
    weight, which running sums find at once: with sources ordered by the rate at
    which they are full, it is the first that the next source doesn't exceed.
    The windows here hold one row per source.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("rate", (F.sum("source_size").over(every) - full) / open_weight)
        .withColumn("first", F.when(F.col("rate") <= F.col("full_at"), F.struct("full_at", -F.col("rate"))))
        .withColumn("rate", -F.min("first").over(every)["col2"])
        .select("source", "source_size", F.least("most", F.col("rate") * F.col("weight")).alias("target"))
    )


def _size() -> Column:
    return F.regexp_count(whole_text(), F.lit(WORD)).cast("long")


def _hash(seed: int) -> Column:
    """A number below 2**HASH_BITS that is the same for a document in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_key(), F.xxhash64(whole_text())), 64 - HASH_BITS)


def _by_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join rows with their source's row, spreading each source over ``SALTS`` groups."""
    spread = per_source.select(F.col("source").alias("of"), *[c for c in per_source.columns if c != "source"])
    spread = spread.withColumn("of_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    near = F.col("source").eqNullSafe(F.col("of")) & (salt("hash", SALTS) == F.col("of_salt"))
    return rows.join(spread, near).drop("of", "of_salt")


def mix_thresholds(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source, how often the mix takes all of it and below which hash once more.

    ``sized`` has source, hash and size. The result has source, source_size,
    target, whole and below. The threshold is found digit by digit: words are
    summed by source and digit of the hash, a running sum over these sums finds
    the digit in which the budget ends, and only documents in it are summed by
    the next digit, until it holds one document. That one is taken if more than half
    of it fits. A larger budget never has a smaller threshold, so its mix holds
    every document of a smaller one.
    """
    work_root(sized.sparkSession)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    budget = (
        source_targets(sized, weights, max_repeats)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumns({"left": rest, "below": F.lit(0).cast("long")})
        .checkpoint()
    )
    bits = HASH_BITS
    while bits:
        span, bits = 2**bits, bits - DIGIT_BITS
        width = 2**bits
        ends = (
            _by_source(sized.select("source", "hash", "size"), budget)
            .where((F.col("hash") >= F.col("below")) & (F.col("hash") - F.col("below") < span))
            .groupBy("source", "left", F.shiftright(F.col("hash") - F.col("below"), bits).alias("digit"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
            .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("digit")))
            .where("upto > left")
            .groupBy(F.col("source").alias("of"))
            .agg(F.min(F.struct("digit", "upto", "words", "docs")).alias("end"))
        )
        budget = (
            budget.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(
                "source", "source_size", "target", "whole",
                (F.col("left") - F.coalesce(F.col("end.upto") - F.col("end.words"), F.lit(0))).alias("left"),
                (F.col("below") + F.coalesce(F.col("end.digit"), F.lit(0)) * width).alias("below"),
                "end.words", "end.docs",
            )
            .checkpoint()
        )
        if budget.where("docs > 1").isEmpty():
            break
    last = F.when(F.col("left") * 2 > F.col("words"), F.lit(width)).otherwise(0)
    return budget.select("source", "source_size", "target", "whole", (F.col("below") + last).alias("below"))


def _times() -> Column:
    return (F.col("whole") + (F.col("hash") < F.col("below")).cast("long")).alias("times")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """How often a mix takes each document, so that every source gives its share of words.

    ``docs`` needs doc_id, text and source; other columns are ignored. Returns one
    row per row of ``docs``: doc_id, size (words), source_size, target and taken
    (words, repeats counted). A missing text has size 0, a missing source is a
    source of its own, and rows that repeat id and text are taken alike.
    """
    work_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", _hash(seed).alias("hash"), _size().alias("size")).checkpoint()
    return _by_source(sized, mix_thresholds(sized, weights, max_repeats)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken")
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """The documents of the mix itself, all columns kept; one taken twice is there twice."""
    work_root(docs.sparkSession)
    sized = docs.select("source", _hash(seed).alias("hash"), _size().alias("size")).checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), "source", _hash(seed).alias("hash"))
    return (
        _by_source(rows, mix_thresholds(sized, weights, max_repeats))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), _times())))
        .where("copy > 0")
        .select("doc.*")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """``mix_sources`` over the ``documents`` table."""
    return mix_sources(read_documents(spark, root))
