"""Store-level jobs: build, quarantine, validated appends, report suite, layout.

A "store" is a folder holding one Parquet snapshot per table
(``<root>/<table>.parquet``). Jobs never change files they read: each writes
new snapshot folders, and the decisions that must be all-or-nothing (accept a
table, accept a batch, refuse a delete) are taken from a small summary
computed by Spark before anything is written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staybase.functions.exprs import key_text
from staybase.functions.joins import deal_out
from staybase.operators import changes, integrity, reports
from staybase.sources.specs import SPECS, TABLE_NAMES
from staybase.sources.tables import (
    Store,
    Tables,
    load_table,
    read_if_present,
    table_path,
    write_manifest,
    write_table,
)


def in_parallel(tasks: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from threads so their jobs share the cluster.

    Each task is a small job (one table's write); submitted together, their
    stages interleave on the executors instead of leaving them idle between
    jobs. Errors propagate.
    """
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(8, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def reference_levels(names) -> list[list[str]]:
    """Tables grouped by depth in the reference graph: parents come in earlier groups."""
    names = [n for n in TABLE_NAMES if n in names]
    depth: dict[str, int] = {}
    for n in names:
        parents = [r.parent for r in SPECS[n].refs if r.parent in names and r.parent != n]
        depth[n] = 1 + max((depth[p] for p in parents), default=-1)
    levels: dict[int, list[str]] = {}
    for n in names:
        levels.setdefault(depth[n], []).append(n)
    return [levels[d] for d in sorted(levels)]


def _concat(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_sizes(t: Tables) -> DataFrame:
    """(table_name, rows) for every table of ``t``, repeats counted; empty tables give 0.

    One global count per table (a global aggregate always yields a row),
    concatenated into one job.
    """
    return _concat(
        [t[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in t]
    )


def write_violations(spark: SparkSession, t: Tables, path: str) -> DataFrame:
    """Write the violation list of every table to ``path`` and read it back.

    Each table's violations are a small job of their own, written to
    ``path/<table>`` concurrently with the others: many small plans schedule
    and re-optimise faster than one union of all of them.
    """
    names = [n for n in TABLE_NAMES if n in t]
    in_parallel(
        {n: (lambda n=n: integrity.table_violations(t, n).write.parquet(f"{path}/{n}")) for n in names}
    )
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in integrity.VIOLATION_COLUMNS])
    return spark.read.schema(schema).parquet(*[f"{path}/{n}" for n in names])


# ---------------------------------------------------------------------------
# Build: validate every table whole, write the accepted ones.


def store_build(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Validate each table whole and write the accepted ones to ``out``.

    Writes ``out/violations`` (the full violation list) and one snapshot per
    accepted table. If booking is accepted, listings with a booking whose
    status is exactly 'Confirmed' are written as 'Booked' (the insert rule
    applied to the loaded bookings). ``out/store`` is then a store whose
    manifest lists the accepted tables as free of repeats (see
    ``sources.tables.load_store``). Returns (table_name, rows_read,
    violations, accepted). ``out`` must be a new folder: nothing is ever
    overwritten, and a rerun over the same input into another folder writes
    the same store.
    """
    violations_path = f"{out}/violations"
    found = write_violations(spark, t, violations_path).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("violations")
    )
    summary = (
        table_sizes(t)
        .join(found, "table_name", "left")
        .select(
            "table_name",
            F.col("rows").cast("bigint").alias("rows_read"),
            F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        )
        .withColumn("accepted", F.col("violations") == 0)
    )
    summary.write.parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    accepted = {r["table_name"] for r in summary.where("accepted").select("table_name").collect()}

    def write_accepted(name: str) -> None:
        df = t[name]
        if name == "listing" and "booking" in accepted:
            df = changes.mark_listings_booked(df, t["booking"])
        write_table(df, table_path(f"{out}/store", name))

    written = [n for n in TABLE_NAMES if n in accepted and n in t]
    in_parallel({n: (lambda n=n: write_accepted(n)) for n in written})
    # accepted tables have no repeated keys, so no repeated rows either
    write_manifest(spark, f"{out}/store", written)
    return summary


# ---------------------------------------------------------------------------
# Quarantine: keep only rows that pass every rule.


def quarantine_load(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Keep the rows that pass every rule; quarantine the rest with their reasons.

    Exact repeats collapse first. A row is quarantined for its own rules
    (required, enum, bound, stay-date, length), a NULL key, a key shared by
    another distinct row, or a unique value shared with another key. Tables
    are processed parents first, and a row whose non-NULL reference has no
    kept parent is quarantined too; since references form an acyclic graph,
    this single pass reaches the fixed point.

    Each stored table is read once: its distinct rows, how often each was stored
    and the rules it breaks by itself go to ``out/checked``. The rules that
    involve other rows need only a few of those columns. The result is
    ``out/<table>.parquet``, partitioned by ``kept``: ``kept=true`` holds the kept
    rows, ``kept=false`` the others with the sorted list of the rules they break.
    """
    kept: dict[str, DataFrame] = {}

    def classify(name: str) -> None:
        spec, checked = SPECS[name], f"{out}/checked/{name}"
        own_rules = [*integrity.row_rules(spec), ("primary_key:null", integrity.has_null(spec.key))]
        (
            deal_out(t[name], list(spec.key))
            .groupBy(*spec.column_names)
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("rules", integrity.broken_rules(own_rules))
            .write.parquet(checked)
        )
        rows = spark.read.parquet(checked)
        faults = {"primary_key:repeat": integrity.repeated_keys(rows, spec)}
        for c in spec.unique:
            faults[f"unique:{c}"] = integrity.keys_sharing(rows, spec, c)
        for r in spec.refs:
            if r.parent in kept:
                parents = kept[r.parent].select(F.col(r.parent_column).alias(r.column))
                faults[f"foreign_key:{r.column}"] = integrity.keys_without_parent(rows, spec, r.column, parents)
        found = _concat([keys.select(*spec.key, F.lit(rule).alias("rule")) for rule, keys in faults.items()])
        found = found.groupBy(*[F.col(k).alias(f"bad {k}") for k in spec.key]).agg(F.collect_set("rule").alias("more"))
        same_key = [F.col(k).eqNullSafe(F.col(f"bad {k}")) for k in spec.key]
        rules = F.array_sort(F.concat("rules", F.coalesce("more", F.array().cast("array<string>"))))
        (
            rows.join(found, same_key, "left")
            .select(*spec.column_names, "copies", F.when(F.size(rules) > 0, rules).alias("rules"))
            .withColumn("kept", F.col("rules").isNull())
            .write.partitionBy("kept")
            .parquet(table_path(out, name))
        )

    for level in reference_levels(t):
        in_parallel({n: (lambda n=n: classify(n)) for n in level})
        for n in level:
            kept[n] = quarantine_part(spark, out, n, kept=True).select(*SPECS[n].column_names)

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    return _concat(
        [
            _classified(spark, out, name).agg(  # a global aggregate: one row even for an empty table
                F.lit(name).alias("table_name"),
                total(F.col("copies")).alias("rows_read"),
                total(F.col("kept").cast("int")).alias("rows_kept"),
                total((~F.col("kept")).cast("int")).alias("rows_quarantined"),
            )
            for name in kept
        ]
    )


def kept_store(spark: SparkSession, out: str, names=TABLE_NAMES) -> Store:
    """The kept rows written by ``quarantine_load`` as a store free of repeats.

    Every kept table is de-duplicated and passes every rule, so jobs over it
    skip their own de-duplication shuffles.
    """
    tables = {n: quarantine_part(spark, out, n, kept=True).select(*SPECS[n].column_names) for n in names}
    return Store(tables, deduplicated=tables)


def _classified(spark: SparkSession, out: str, name: str) -> DataFrame:
    schema = SPECS[name].struct
    for column, kind in {"copies": T.LongType(), "rules": T.ArrayType(T.StringType()), "kept": T.BooleanType()}.items():
        schema.add(column, kind)
    return spark.read.schema(schema).parquet(table_path(out, name))


def quarantine_part(spark: SparkSession, out: str, name: str, kept: bool) -> DataFrame:
    """The kept (or quarantined) rows of one table written by ``quarantine_load``."""
    return _classified(spark, out, name).where(F.col("kept") == F.lit(kept))


# ---------------------------------------------------------------------------
# Validated appends.


def batch_violations(stored: Tables, name: str, batch: DataFrame) -> DataFrame:
    """(rule, row_key) violations of a batch of new rows for table ``name``.

    Row rules of the table; the key NULL, repeated within the batch (exact
    repeats included) or already present in the stored table; unique values
    repeated within the batch or already stored under another key; non-NULL
    references with no row in the stored parent tables.

    A batch is small next to its store, so the store is probed with the
    batch and never shuffled: the stored key (or parent key) column is
    semi-joined against the batch's distinct values, which is the small side
    of the join and is broadcast once adaptive execution has measured it.
    """
    spec = SPECS[name]
    key = list(spec.key)
    frames = [integrity.row_violations(batch, spec).select("rule", "row_key")]
    frames.append(integrity.primary_key_violations(batch, spec).select("rule", "row_key"))
    if name in stored:
        batch_keys = batch.select(*key).distinct()
        existing = stored[name].select(*key).join(batch_keys, key, "left_semi").distinct()
        frames.append(existing.select(F.lit("primary_key:repeat").alias("rule"), key_text(key).alias("row_key")))
        for c in spec.unique:
            values = batch.where(F.col(c).isNotNull()).select(c).distinct()
            near = stored[name].select(*key, c).join(values, c, "left_semi")
            both = near.unionByName(batch.select(*key, c))
            hits = integrity.unique_violations(both, spec, c).select("rule", "row_key")
            frames.append(hits.join(batch.select(key_text(key).alias("row_key")), "row_key", "left_semi"))
    elif spec.unique:
        frames += [integrity.unique_violations(batch, spec, c).select("rule", "row_key") for c in spec.unique]
    for r in spec.refs:
        if r.parent not in stored:
            continue
        values = batch.select(F.col(r.column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        found = stored[r.parent].select(F.col(r.parent_column).alias("_v")).join(values, "_v", "left_semi")
        missing = values.join(found, "_v", "left_anti")
        frames.append(
            batch.select(*key, r.column)
            .join(missing, F.col(r.column) == F.col("_v"), "left_semi")
            .select(F.lit(f"foreign_key:{r.column}").alias("rule"), key_text(key).alias("row_key"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def validated_append(
    spark: SparkSession, stored: Tables, name: str, batch: DataFrame, table_folder: str, work: str
) -> tuple[DataFrame, bool]:
    """Check a batch against every rule and the stored rows; append it only if clean.

    ``stored[name]`` is the table kept at ``table_folder``. The violations are
    written to ``work/violations``; when there are none the batch's files are
    added to ``table_folder`` (an append, the stored files are not rewritten).
    Returns the violations and whether the batch was accepted. One violation
    rejects the whole batch and leaves the table untouched.
    """
    batch_violations(stored, name, batch).write.parquet(f"{work}/violations")
    violations = spark.read.parquet(f"{work}/violations")
    accepted = violations.isEmpty()
    if accepted:
        batch.select(*SPECS[name].column_names).write.mode("append").parquet(table_folder)
    return violations, accepted


def booking_ingest(
    spark: SparkSession, stored: Tables, batch: DataFrame, now: dt.datetime, store_root: str, work: str
) -> DataFrame:
    """Append a booking batch: defaults, validation, all-or-nothing append, mark booked.

    ``stored["booking"]`` is the table kept at ``store_root/booking.parquet``.
    Omitted columns are filled with their defaults first. On acceptance the
    batch is appended there and a listing snapshot with 'Booked' marks is
    written to ``store_root/listing.parquet``. Returns one row: batch_rows,
    violations, accepted, booking_rows_after, listings_marked.
    """
    from staybase.sources.batches import apply_defaults

    batch = apply_defaults(batch, SPECS["booking"], now)
    booking_folder = table_path(store_root, "booking")
    violations, accepted = validated_append(spark, stored, "booking", batch, booking_folder, work)
    marked = 0
    if accepted:
        hits = (
            batch.where(F.col("booking_status") == "Confirmed")
            .select("listing_id")
            .distinct()
            .join(stored["listing"].select("listing_id"), "listing_id", "left_semi")
        )
        listing = changes.mark_listings_booked(stored["listing"], batch)
        write_table(listing, table_path(store_root, "listing"))
        marked = hits.count()
    after = load_table(spark, SPECS["booking"], booking_folder)
    counts = (
        batch.select(F.lit(1).alias("b"), F.lit(0).alias("a"))
        .unionByName(after.select(F.lit(0).alias("b"), F.lit(1).alias("a")))
        .agg(F.sum("b").cast("bigint").alias("batch_rows"), F.sum("a").cast("bigint").alias("booking_rows_after"))
    )
    n_violations = violations.count()
    return counts.select(
        F.coalesce("batch_rows", F.lit(0)).cast("bigint").alias("batch_rows"),
        F.lit(n_violations).cast("bigint").alias("violations"),
        F.lit(accepted).alias("accepted"),
        F.coalesce("booking_rows_after", F.lit(0)).cast("bigint").alias("booking_rows_after"),
        F.lit(marked).cast("bigint").alias("listings_marked"),
    )


def batch_sequence_append(
    spark: SparkSession,
    stored: Tables,
    batches: list[tuple[dt.date, DataFrame]],
    out: str,
) -> DataFrame:
    """Append booking batches in order, each validated against the store as it stands.

    The store is what ``appended_bookings`` reads from ``out``: the stored booking
    table, copied there at the start, and every accepted batch, each in a folder of
    its own. A row in ``out/progress`` records each decision with its counts and
    folder. Only folders that such a row names belong to the store, so one written
    just before a crash is ignored and redone on restart, and a rerun with the same
    ``out`` resumes after the last finished batch. Nothing is overwritten.
    Returns (batch_month, batch_rows, violations, accepted, rows_after).
    """

    def write_rows(rows: DataFrame, label: str) -> str:
        path = f"{out}/booking/{label}-{uuid.uuid4().hex[:12]}"
        write_table(rows, path)
        return path

    def record(*decision: object) -> None:
        spark.createDataFrame([decision], PROGRESS).write.mode("append").parquet(f"{out}/progress")

    done = {r["batch_month"]: r for r in _progress(spark, out).collect()}
    if None in done:
        rows = max(r["rows_after"] for r in done.values())
    else:
        path = write_rows(stored["booking"], "start")
        rows = load_table(spark, SPECS["booking"], path).count()
        record(None, rows, 0, True, rows, path)
    for month, batch in batches:
        if month in done:
            continue
        store = {**stored, "booking": appended_bookings(spark, out)}
        batch_rows = batch.count()
        violations = batch_violations(store, "booking", batch).count()
        path = None
        if not violations:
            path = write_rows(batch, month.isoformat())
            rows += batch_rows
        record(month, batch_rows, violations, not violations, rows, path)
    return _progress(spark, out).where(F.col("batch_month").isNotNull()).drop("path")


PROGRESS = "batch_month date, batch_rows bigint, violations bigint, accepted boolean, rows_after bigint, path string"


def _progress(spark: SparkSession, out: str) -> DataFrame:
    """The decisions of ``batch_sequence_append``; the one without a month is the store at the start."""
    rows = read_if_present(lambda: spark.read.schema(PROGRESS).parquet(f"{out}/progress"))
    if rows is None:
        return spark.createDataFrame([], PROGRESS)
    # one row per month, should a decision have been recorded twice
    return rows.groupBy("batch_month").agg(F.min(F.struct(*rows.columns)).alias("r")).select("r.*")


def appended_bookings(spark: SparkSession, out: str) -> DataFrame:
    """The booking table that ``batch_sequence_append`` keeps in ``out``, as of its last decision."""
    paths = _progress(spark, out).where("accepted").select("path").collect()
    return spark.read.schema(SPECS["booking"].struct).parquet(*[r["path"] for r in paths])


# ---------------------------------------------------------------------------
# Reports and layout.

REPORTS = {
    "active_listings_with_ratings": reports.active_listings_with_ratings,
    "top_rated_listings": reports.top_rated_listings,
    "host_revenue": reports.host_revenue,
    "listing_occupancy": reports.listing_occupancy,
    "guest_cancellations": reports.guest_cancellations,
    "amenity_popularity": reports.amenity_popularity,
    "monthly_booking_trend": reports.monthly_booking_trend,
    "city_average_price": reports.city_average_price,
    "payment_status_breakdown": reports.payment_status_breakdown,
    "unreviewed_stays": reports.unreviewed_stays,
    "best_value_listings": reports.best_value_listings,
}


def report_suite(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Run the read model and the ten reports and write each to ``out/<report>``.

    A sorted report is written sorted: its part files hold consecutive
    ranges in file-name order. Returns (report_name, row_count).
    """
    in_parallel(
        {name: (lambda name=name, fn=fn: fn(t).write.parquet(f"{out}/{name}")) for name, fn in REPORTS.items()}
    )
    return _concat(
        [
            spark.read.parquet(f"{out}/{name}")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(name).alias("report_name"), "row_count")
            for name in REPORTS
        ]
    )


# Sort keys per table, from the common lookups: the leading columns serve
# range pruning through Parquet min/max statistics; the trailing key keeps a
# hot leading value (a busy listing, a big city) spread over several files.
LAYOUTS: Mapping[str, tuple[str, ...]] = {
    "property": ("city", "host_id", "property_id"),
    "listing": ("availability_status", "property_id", "listing_id"),
    "booking": ("check_in_date", "check_out_date", "listing_id", "guest_id", "booking_id"),
    "payment": ("booking_id", "payment_id"),
    "review": ("listing_id", "review_id"),
}


def write_laid_out(df: DataFrame, name: str, path: str) -> None:
    """Write one table range-partitioned and sorted on its layout columns."""
    cols = LAYOUTS[name]
    df.repartitionByRange(*cols).sortWithinPartitions(*cols).write.parquet(path)


def contents(df: DataFrame) -> tuple[int, int]:
    """The number of rows and a sum of their hashes: equal for equal rows in any order and number.

    A hash skips NULLs, so which columns are NULL is hashed along with the values.
    """
    missing = [F.col(f"`{c}`").isNull() for c in df.columns]
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], *missing).cast("decimal(38,0)")
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(digest), F.lit(0))).first()
    return rows, int(total)


def check_copy(name: str, written: DataFrame, source: DataFrame) -> None:
    """Fail unless ``written`` holds exactly the rows of ``source``."""
    if contents(written) != contents(source):
        raise ValueError(f"the snapshot of {name} differs from its source")


def snapshot_write(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write the laid-out tables to fresh folders, compare them with their source and count their rows."""
    names = [n for n in LAYOUTS if n in t]
    in_parallel({n: (lambda n=n: write_laid_out(t[n], n, table_path(out, n))) for n in names})
    back = {n: load_table(spark, SPECS[n], table_path(out, n)) for n in names}
    in_parallel({n: (lambda n=n: check_copy(n, back[n], t[n])) for n in names})
    return table_sizes(back).select("table_name", F.col("rows").cast("bigint").alias("rows_read_back"))
