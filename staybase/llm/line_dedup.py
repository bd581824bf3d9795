"""Removal of lines that many documents repeat, such as notices and menus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staybase.llm.corpus import ASCII_SPACE, ascii_lower, id_key, id_of, read_documents, salt, whole_text
from staybase.sources.tables import work_root

SALTS = 32


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, salts: int = SALTS
) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, except in the first that holds them.

    ``docs`` needs doc_id and text; other columns are ignored. Lines are equal
    when they are once ASCII white space is stripped at both ends and A-Z lowered;
    keys under ``min_chars`` characters always stay. The smallest doc_id that
    holds a repeated line keeps all its copies of it.

    Returns one row per row of ``docs``: doc_id, n_lines, n_dropped, kept_text. A
    missing text counts as one empty line, a missing id as the smallest id, and
    rows that share an id as one document.

    Only 128-bit line hashes and positions are shuffled, spread by a salt of the
    document, so a line found in a third of all documents is no task of its own.
    """
    work_root(docs.sparkSession)
    texts = docs.select(id_key().alias("id"), whole_text().alias("text")).withColumn(
        "version", F.xxhash64("text")
    )
    lines = (
        texts.select("id", "version", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .withColumn("line", ascii_lower(F.btrim("line", F.lit(ASCII_SPACE))))
        .where(F.char_length("line") >= min_chars)
        .select(
            "id", "version", "pos", salt("id", salts).alias("salt"),
            F.xxhash64("line").alias("h1"), F.xxhash64(F.lit("second"), "line").alias("h2"),
        )
        .repartition("h1", "h2", "salt")
        .checkpoint()
    )
    per_line = Window.partitionBy("h1", "h2")
    common = (
        lines.groupBy("h1", "h2", "salt", "id")
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2", "salt")
        .agg(F.count("*").alias("n_docs"), F.min("id").alias("first_id"))
        .withColumns({"n_docs": F.sum("n_docs").over(per_line), "first_id": F.min("first_id").over(per_line)})
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    dropped = (
        lines.join(common, ["h1", "h2", "salt"])
        .where("id <> first_id")
        .groupBy("id", "version")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    split = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return (
        texts.join(dropped, ["id", "version"], "left")
        .withColumn("lines", split)
        .select(
            id_of("id").alias("doc_id"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n"))
            .alias("kept_text"),
        )
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped per document of the ``documents`` table, and the digest of what stays."""
    return drop_repeated_lines(read_documents(spark, root)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
