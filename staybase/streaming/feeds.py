"""Structured Streaming jobs over arriving table files.

Sources are folders (or globs) of Parquet files read with the table's
declared schema; progress is checkpointed, so a stopped job resumes where it
left off and a restarted one neither loses nor repeats input.

Three shapes:

- ``land``: append arriving rows to a Parquet store (exactly-once file sink).
- ``listings_booked``: keep the ids of listings with a confirmed booking, one
  folder per micro-batch; a listing snapshot overlays them on read.
- ``AggregateFeed``: de-duplicate rows on their key with checkpointed state,
  aggregate on a natural key (month, listing, status...) and, after every
  trigger, write the groups that changed to a new folder and log it with its
  epoch. Readers take the newest row of each group. A new folder is merged with those
  before it while they aren't much larger, so few are read and a row is
  rewritten a few times at most. A replayed epoch writes equal rows; nothing is overwritten.
  The state holds one entry per seen key: no row is ever dropped for being
  late, which a watermark would do.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staybase.operators.changes import mark_listings_booked
from staybase.sources.specs import SPECS
from staybase.sources.tables import load_table, read_if_present

LOG = "epoch long, since long, n long, path string"  # a folder with n rows of the epochs from since to epoch


def stream_source(spark: SparkSession, name: str, path: str, max_files: int | None = None) -> DataFrame:
    """Arriving files of table ``name`` under ``path``, with the declared schema."""
    reader = spark.readStream.schema(SPECS[name].struct)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def single_file_glob(path: str) -> str:
    """A glob matching exactly ``path``; file streams need a folder or a glob."""
    return path[:-1] + "[" + path[-1] + "]"


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (one restartable run)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def run_continuously(writer, checkpoint: str, every: str = "1 minute") -> StreamingQuery:
    """Start the stream with a micro-batch every ``every`` and return the running query."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def land(spark: SparkSession, name: str, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append every arriving row of ``name`` to the Parquet store at ``sink``.

    The file sink commits each micro-batch once through its log, so after any
    number of stops and restarts the store holds each source row exactly once
    per occurrence, exact source repeats included.
    """
    stream = stream_source(spark, name, source, max_files)
    run_until_caught_up(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return load_table(spark, SPECS[name], sink)


def listings_booked(
    spark: SparkSession, listing: DataFrame, source: str, sink: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """The listing snapshot with 'Booked' for every listing a streamed booking confirmed.

    Each micro-batch writes the distinct ids of listings it confirmed to a
    new folder of ``sink``; a replayed micro-batch writes its ids again,
    which changes nothing since the rule is idempotent and order-independent,
    so no state is needed. The sink grows with distinct listings per batch
    rather than with bookings. The marks are overlaid on the one snapshot
    given.
    """

    def write_marks(batch: DataFrame, epoch: int) -> None:
        ids = batch.where(F.col("booking_status") == "Confirmed").select("listing_id").distinct()
        ids.write.parquet(f"{sink}/epoch={epoch}-{uuid.uuid4().hex[:12]}")

    stream = stream_source(spark, "booking", source, max_files).select("listing_id", "booking_status")
    run_until_caught_up(stream.writeStream.foreachBatch(write_marks), checkpoint)
    ids = read_if_present(lambda: spark.read.schema("listing_id bigint").parquet(sink).select("listing_id"))
    if ids is None:  # no batch has run yet
        ids = spark.createDataFrame([], "listing_id bigint")
    marks = ids.withColumn("booking_status", F.lit("Confirmed"))
    return mark_listings_booked(listing, marks)


class AggregateFeed:
    """A checkpointed streaming aggregate of which each epoch writes what changed.

    ``prepare`` turns the stream into rows to aggregate (filters, derived
    keys); rows are de-duplicated on ``dedup_keys`` with state, grouped by
    ``group_keys`` and aggregated with ``aggs``. Callers turn ``current()``
    into the published result with a batch job (for instance joining
    dimension tables onto per-listing state). ``whole`` has every epoch write all groups,
    which session windows need: a late row can make two of them one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dedup_keys: Sequence[str],
        group_keys: Sequence,
        aggs: Sequence,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        whole: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dedup_keys = list(dedup_keys)
        self.group_keys = list(group_keys)
        self.aggs = list(aggs)
        self.prepare = prepare
        self.whole = whole
        self.arriving: StructType | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _parts(self, before: int | None = None) -> list[Row]:
        """The logged folders that together hold all epochs, or those ``before`` one, newest first."""
        log = read_if_present(lambda: self.spark.read.schema(LOG).parquet(f"{self.root}/log"))
        parts: list[Row] = []
        for part in sorted(log.collect() if log else [], key=lambda r: (r["epoch"], r["path"]), reverse=True):
            if part["epoch"] < (parts[-1]["since"] if parts else part["epoch"] + 1 if before is None else before):
                parts.append(part)
        return parts

    def _newest(self, paths: list[str]) -> DataFrame:
        """The newest row of each group in some folders, with the epoch that wrote it."""
        rows = self.spark.read.parquet(*paths)
        if self.whole or len(paths) == 1:
            return rows
        values = [c for c in rows.columns if c not in self.group_keys]
        newest = F.max_by(F.struct(*values), "epoch").alias("newest")
        return rows.groupBy(*self.group_keys).agg(newest).select(*self.group_keys, "newest.*")

    def _write_epoch(self, batch: DataFrame, epoch: int) -> None:
        # a new folder per attempt; the log row written after it says which folder counts
        def write(rows: DataFrame) -> tuple[str, int]:
            path = f"{self.root}/changes/epoch={epoch}-{uuid.uuid4().hex[:12]}"
            rows.write.parquet(path)
            return path, self.spark.read.parquet(path).count()

        path, n = write(batch.withColumn("epoch", F.lit(epoch).cast("long")))
        since, merged, together = epoch, [path], n
        for part in [] if self.whole else self._parts(before=epoch):
            if part["n"] > 2 * together:
                break
            since, together = part["since"], together + part["n"]
            merged.append(part["path"])
        if len(merged) > 1:
            path, n = write(self._newest(merged))
        entry = (epoch, 0 if self.whole else since, n, path)
        self.spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def _aggregate(self, rows: DataFrame) -> DataFrame:
        distinct = self.prepare(rows).dropDuplicates(self.dedup_keys)
        return distinct.groupBy(*self.group_keys).agg(*self.aggs)

    def _writer(self, stream: DataFrame):
        self.arriving = stream.schema
        return self._aggregate(stream).writeStream.outputMode("complete" if self.whole else "update").foreachBatch(self._write_epoch)

    def run(self, stream: DataFrame) -> None:
        """Consume everything available now, updating state and the snapshot."""
        run_until_caught_up(self._writer(stream), self.checkpoint)

    def start(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Keep the aggregate current with a micro-batch every ``every``; returns the query."""
        return run_continuously(self._writer(stream), self.checkpoint, every)

    def current(self) -> DataFrame | None:
        """The complete aggregate after the latest finished epoch; no rows if none has finished.

        None if the feed hasn't seen a stream yet, so that the columns aren't known.
        """
        parts = self._parts()
        if not parts:  # nothing written yet
            return self._aggregate(self.spark.createDataFrame([], self.arriving)) if self.arriving else None
        return self._newest([p["path"] for p in parts]).drop("epoch")
