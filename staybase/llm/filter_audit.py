"""What quality filters do to each other: every order of applying them, from one count of failures."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staybase.functions.joins import spread_join
from staybase.llm.corpus import id_key, read_documents, whole_text
from staybase.sources.tables import fresh_folder, table_path

COPY = "E"
SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
STEP = f"struct<filter_order: string, step: int, {', '.join(f'{c}: bigint' for c in COUNTS)}>"


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails: A too short, B repetitive, C shouting, D with characters of markup or code."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, filters: Mapping[str, Column] | None = None) -> DataFrame:
    """Per row of ``docs``: id, part and failed, the letters of the filters that the document fails.

    ``docs`` needs doc_id, text and lang. ``filters`` (by default ``text_filters``) tell by
    letter which rows fail; one more, ``COPY``, fails those whose whole text a smaller doc_id
    has too. Rows that share an id and a text are no copies of each other. part is lang,
    empty if missing. Texts are read once; what the filters found is written and
    copies are looked for among digests.
    """
    spark, path = docs.sparkSession, fresh_folder(docs.sparkSession, "filter-audit")
    filters = text_filters(whole_text()) if filters is None else filters
    failed = F.concat_ws("", *[F.when(fails, F.lit(letter)) for letter, fails in filters.items()])
    digest = F.unhex(F.sha2(whole_text(), 256))
    found = docs.select(id_key().alias("id"), F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"), digest.alias("digest"))
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    first = found.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    is_copy = F.when(F.col("id") > F.col("first"), F.lit(COPY))
    return spread_join(found, first, ["digest"], ["id"], "left").select("id", "part", F.concat_ws("", "failed", is_copy).alias("failed"))


def fold_orders(letters: str) -> Column:
    """All steps of all orders of the filters ``letters``, for the documents of one row.

    They fail the filters in column ``failed`` and are ``n``, of them ``good`` and ``toxic``.
    """

    def apply(state: Column, letter: Column) -> Column:
        gone, fails = state["gone"], F.contains("failed", letter)
        counts = {
            "kept": F.when(~gone & ~fails, F.col("n")),
            "removed": F.when(~gone & fails, F.col("n")),
            "redundant": F.when(gone & fails, F.col("n")),
            "unique_fails": F.when(F.col("failed") == letter, F.col("n")),
            "good_lost": F.when(~gone & fails, F.col("good")),
            "toxic_lost": F.when(~gone & fails, F.col("toxic")),
        }
        step = F.struct(state["order"], F.size(state["steps"]) + 1, *[F.coalesce(c, F.lit(0)) for c in counts.values()])
        return F.struct(
            (gone | fails).alias("gone"), state["order"].alias("order"), F.concat(state["steps"], F.array(step.cast(STEP))).alias("steps")
        )

    def fold(order: Column) -> Column:
        start = F.struct(F.lit(False).alias("gone"), order.alias("order"), F.array().cast(f"array<{STEP}>").alias("steps"))
        return F.aggregate(F.split(order, ""), start, apply, lambda state: state["steps"])

    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    return F.flatten(F.transform(orders, fold))


def audit_filters(failed: DataFrame, labels: DataFrame, letters: str) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    ``failed`` has id, part and failed, as ``failed_filters`` returns them; ``labels`` has doc_id,
    quality and toxic, and an id with several counts as good or toxic if one says so. Returns per part,
    filter_order and step: kept (after the step), removed (by it), redundant (failing its
    filter but removed before), unique_fails (failing its filter alone), good_lost and
    toxic_lost (of those removed) and shapley, what its filter removes in all orders
    together. An empty table gives an empty result.

    Documents are counted by what they fail, at most 2 to the power of the filters
    groups a part. Only these go through the orders, each as a whole.
    """
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cells = (
        failed.join(known, "id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    )
    steps = cells.select("part", F.inline(fold_orders(letters))).groupBy("part", "filter_order", "step")
    letter = F.substr("filter_order", "step", F.lit(1))
    total = F.sum("removed").over(Window.partitionBy("part", letter))
    return steps.agg(*[F.sum(c).alias(c) for c in COUNTS]).withColumn("shapley", total)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """``audit_filters`` for the ``documents`` and ``labels`` tables."""
    labels = spark.read.parquet(table_path(root, "labels"))
    return audit_filters(failed_filters(read_documents(spark, root)), labels, "ABCDE")
