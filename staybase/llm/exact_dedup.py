"""Exact de-duplication of whole texts, safe for texts with millions of copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staybase.functions.joins import join_few
from staybase.llm.corpus import id_key, id_of, read_documents, salt, whole_text
from staybase.sources.tables import fresh_folder

SALTS = 64


def exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For every document, which of the documents with the same text stays.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256. The
    largest doc_id of equal texts stays. A missing text counts as empty and a
    missing id as the smallest. Of rows that repeat both id and text one stays.

    A first pass counts digests alone, since texts that differ in their digest
    differ; only texts whose digest repeats are moved. Those are merged within
    each map task, then within salted groups of a digest, and the salted winners
    are merged last, each time by the whole text. No task ever holds more of one
    text's copies than its share of the salts. The repeated digests are written, in
    a short form, so that few enough can be sent to all tasks.
    """
    spark = docs.sparkSession
    rows = docs.select(
        id_key().alias("id"), whole_text().alias("text"), salt("doc_id", salts).alias("salt")
    ).withColumn("digest", F.sha2("text", 256))
    named = rows.groupBy("digest", "salt", "id").agg(F.count("*").alias("rows"))

    path = fresh_folder(spark, "repeated-digests")
    short = F.xxhash64("digest").alias("short")
    rows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select(short).write.parquet(path)
    repeated = spark.read.schema("short long").parquet(path)
    copies = join_few(rows.select("*", short), repeated, ["short"], ["id"], "left_semi")
    per_text = Window.partitionBy("digest", "text")
    winners = (
        copies.groupBy("digest", "salt", "text")
        .agg(F.max("id").alias("keep"), F.count("*").alias("size"))
        .withColumns({"keep": F.max("keep").over(per_text), "size": F.sum("size").over(per_text)})
    )
    decided = (
        copies.join(winners, ["digest", "salt", "text"])
        .groupBy("digest", "salt", "id")
        .agg(F.max("keep").alias("keep"), F.max("size").alias("size"))
    )
    return (
        named.join(decided, ["digest", "salt", "id"], "left")
        .withColumn("keep", F.coalesce("keep", "id"))
        .select("*", F.posexplode(F.sequence(F.lit(1), F.col("rows"))).alias("copy", "_"))
        .select(
            id_of("id").alias("doc_id"),
            id_of("keep").alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            ((F.col("id") == F.col("keep")) & (F.col("copy") == 0)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each text, the one with the largest id, all columns kept.

    Of rows that repeat both id and text any one stays. The ids that lose a row are
    written first: as long as they are few, no text is shuffled to take them out.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "exact-copies")
    losing = exact_copies(docs).groupBy(id_key().alias("losing id"), F.unhex("text_sha256").alias("losing text"))
    losing.agg(F.bool_and("kept").alias("whole"), F.bool_or("kept").alias("repeated")).where("not whole").write.parquet(path)
    losing = spark.read.schema("`losing id` long, `losing text` binary, repeated boolean").parquet(path)

    text = F.unhex(F.sha2(whole_text(), 256)).alias("losing text")
    rows = docs.select(F.struct("*").alias("doc"), id_key().alias("losing id"), text)
    key = ["losing id", "losing text"]
    repeated = join_few(rows, losing.where("repeated"), key, key, "left_semi").groupBy(*key).agg(F.first("doc").alias("doc"))
    return join_few(rows, losing, key, key, "left_anti").select("doc.*").union(repeated.select("doc.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """``exact_copies`` over the ``documents`` table."""
    return exact_copies(read_documents(spark, root))
