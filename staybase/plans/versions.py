"""Every earlier state of a table, merged from its dated snapshots.

A version is a state of a row from ``valid_from`` up to, not including, ``valid_to``,
which is NULL as long as the state holds. A folder keeps one subfolder per merged
snapshot, with the versions it ended and those it shows. A merge reads what the one
before it showed, never older history, and a row in ``log`` says which folders
count, so one that a lost run left behind is ignored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from staybase.sources.tables import read_if_present

LOG = "as_of date, attempt int, path string"


def _merges(spark: SparkSession, folder: str) -> list:
    """The merges that count, oldest first: the last one logged for each date."""
    log = read_if_present(lambda: spark.read.schema(LOG).parquet(f"{folder}/log"))
    if log is None:
        return []
    return log.groupBy("as_of").agg(F.max(F.struct("attempt", "path")).alias("last")).select("as_of", "last.*").orderBy("as_of").collect()


def _stored(like: DataFrame, folder: str, *paths: str) -> DataFrame:
    """The versions written by some merges, with ``ended`` true for those that they ended."""
    added = [StructField("valid_from", DateType()), StructField("valid_to", DateType()), StructField("ended", BooleanType())]
    reader = like.sparkSession.read.schema(StructType([*like.schema, *added])).option("basePath", f"{folder}/merged")
    return reader.parquet(*paths).select(*[F.col(f"`{c}`") for c in like.columns], *[x.name for x in added])


def merge_snapshot(snapshot: DataFrame, as_of: dt.date, folder: str) -> None:
    """Merge the snapshot taken on ``as_of`` into the versions kept at ``folder``.

    Rows are the same state if they are equal in all columns, NULL being equal to NULL, so one
    grouping tells what went on, began and ended; exact repeats count once. Merging a date
    again replaces what its last merge did, and nothing changes if the snapshot is the
    same. A snapshot older than the latest one is refused.
    """
    spark, merged = snapshot.sparkSession, _merges(snapshot.sparkSession, folder)
    if merged and merged[-1]["as_of"] > as_of:
        raise ValueError(f"a snapshot of {merged[-1]['as_of']} was merged before that of {as_of}")
    before = [m for m in merged if m["as_of"] < as_of]
    states = snapshot.select("*", F.lit(as_of).alias("valid_from"), F.lit(True).alias("shown"))
    if before:
        known = _stored(snapshot, folder, before[-1]["path"]).where("not ended").drop("valid_to", "ended")
        states = states.unionByName(known.withColumn("shown", F.lit(False)))
    path = f"{folder}/merged/merge={as_of}-{uuid.uuid4().hex[:12]}"
    (
        states.groupBy(*[F.col(f"`{c}`") for c in snapshot.columns])
        .agg(F.min("valid_from").alias("valid_from"), F.bool_or("shown").alias("shown"))
        .select("*", F.when(~F.col("shown"), F.lit(as_of)).alias("valid_to"), (~F.col("shown")).alias("ended"))
        .drop("shown")
        .write.partitionBy("ended")
        .parquet(path)
    )
    attempt = 1 + max((m["attempt"] for m in merged if m["as_of"] == as_of), default=0)
    spark.createDataFrame([(as_of, attempt, path)], LOG).write.mode("append").parquet(f"{folder}/log")


def versions(like: DataFrame, folder: str, on: dt.date | None = None) -> DataFrame:
    """All versions kept at ``folder``, or those valid ``on`` one day; ``like`` has the table's columns."""
    merged = [m["path"] for m in _merges(like.sparkSession, folder)]
    if not merged:
        return like.limit(0).select("*", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    found = _stored(like, folder, merged[-1])
    if merged[:-1]:
        found = found.unionByName(_stored(like, folder, *merged[:-1]).where("ended"))
    if on is not None:
        found = found.where((F.col("valid_from") <= F.lit(on)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(on))))
    return found.drop("ended")
