"""Store plans: build, quarantine, validated appends, resumable sequences, layout round trip."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from staybase.functions.exprs import key_text, timestamp_ntz
from staybase.operators import integrity
from staybase.plans import store
from staybase.sources.specs import SPECS, TABLE_NAMES
from staybase.sources.tables import load_table, load_tables, table_path
from tests.compare import norm_rows
from tests.conftest import data_dir


def _rows(df):
    return sorted(norm_rows(df.collect()), key=repr)


def test_store_build_accepts_only_clean_tables_and_reruns_the_same(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp() + "/first"
    first = {r["table_name"]: r for r in store.store_build(spark, t, out).collect()}
    counts = {r[0]: r[1] for r in integrity.integrity_report(t).groupBy("table_name").count().collect()}
    for name in TABLE_NAMES:
        assert first[name]["violations"] == counts.get(name, 0)
        assert first[name]["accepted"] == (counts.get(name, 0) == 0)
        assert first[name]["rows_read"] == t[name].count()
    written = {n: _rows(load_table(spark, SPECS[n], table_path(f"{out}/store", n))) for n in first if first[n]["accepted"]}
    out2 = tempfile.mkdtemp() + "/again"
    store.store_build(spark, t, out2)
    again = {n: _rows(load_table(spark, SPECS[n], table_path(f"{out2}/store", n))) for n in written}
    assert written == again


def test_quarantine_keeps_only_rows_that_pass_every_rule(spark):
    t = load_tables(spark, data_dir("odd"))
    out = tempfile.mkdtemp()
    summary = {r["table_name"]: r for r in store.quarantine_load(spark, t, out).collect()}
    kept = {n: store.quarantine_part(spark, out, n, kept=True).select(*SPECS[n].column_names) for n in TABLE_NAMES}
    assert integrity.integrity_report(kept).count() == 0
    for n in TABLE_NAMES:
        distinct = t[n].distinct().count()
        assert summary[n]["rows_kept"] + summary[n]["rows_quarantined"] == distinct
        assert summary[n]["rows_read"] == t[n].count()


def _split(t, since, root=None):
    new = F.col("booking_date") >= timestamp_ntz(since)
    stored = dict(t)
    stored["booking"] = t["booking"].where(~new)
    if root is not None:
        stored["booking"].write.parquet(table_path(root, "booking"))
        stored["booking"] = load_table(t["booking"].sparkSession, SPECS["booking"], table_path(root, "booking"))
    return stored, t["booking"].where(new)


def test_booking_ingest_rejects_whole_batch_and_writes_nothing(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["booking", "guest", "listing", "admins"])
    out = tempfile.mkdtemp()
    stored, batch = _split(t, dt.datetime(2026, 6, 1), out)
    # a batch that repeats a stored booking is rejected whole
    bad = batch.unionByName(stored["booking"].limit(1))
    row = store.booking_ingest(spark, stored, bad, dt.datetime(2026, 7, 1), out, f"{out}/work").first()
    assert not row["accepted"] and row["violations"] >= 1
    assert row["booking_rows_after"] == stored["booking"].count() and row["listings_marked"] == 0
    import os

    assert not os.path.exists(table_path(out, "listing"))  # no listing changes on rejection


def test_booking_ingest_accepts_clean_batch_and_marks_listings(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["booking", "guest", "listing", "admins"])
    out = tempfile.mkdtemp()
    stored, batch = _split(t, dt.datetime(2026, 6, 1), out)
    clean_ids = store.batch_violations(stored, "booking", batch).select(F.col("row_key").cast("bigint").alias("booking_id"))
    clean = batch.join(clean_ids, "booking_id", "left_anti").cache()
    n_clean = clean.count()
    row = store.booking_ingest(spark, stored, clean, dt.datetime(2026, 7, 1), out, f"{out}/work").first()
    assert row["accepted"] and row["violations"] == 0
    assert row["booking_rows_after"] == t["booking"].where("booking_date < '2026-06-01'").count() + n_clean
    confirmed = clean.where("booking_status = 'Confirmed'").select("listing_id").distinct()
    assert row["listings_marked"] == confirmed.join(t["listing"], "listing_id", "left_semi").count()
    listing = load_table(spark, SPECS["listing"], table_path(out, "listing"))
    marked = listing.join(confirmed, "listing_id", "left_semi")
    assert marked.where("availability_status <> 'Booked'").count() == 0


def test_batch_sequence_resumes_after_the_last_finished_batch(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["booking", "guest", "listing", "admins"])
    stored, _ = _split(t, dt.datetime(2026, 1, 1))
    month = F.trunc(F.col("booking_date").cast("date"), "month")
    batches = [(dt.date(2026, m, 1), t["booking"].where(month == F.lit(dt.date(2026, m, 1)))) for m in range(1, 7)]
    one_go = _rows(store.batch_sequence_append(spark, stored, batches, tempfile.mkdtemp()))
    out = tempfile.mkdtemp()
    store.batch_sequence_append(spark, stored, batches[:3], out)
    resumed = _rows(store.batch_sequence_append(spark, stored, batches, out))
    assert resumed == one_go
    assert len(one_go) == 6


def test_laid_out_snapshots_round_trip(spark):
    t = load_tables(spark, data_dir("odd"), list(store.LAYOUTS))
    out = tempfile.mkdtemp() + "/snap"
    counts = {r[0]: r[1] for r in store.snapshot_write(spark, t, out).collect()}
    for n in store.LAYOUTS:
        back = load_table(spark, SPECS[n], table_path(out, n))
        assert counts[n] == t[n].count()
        assert _rows(back) == _rows(t[n])


def test_report_suite_counts_every_report_even_empty_ones(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    t["review"] = t["review"].limit(0)  # no reviews: the top-rated report is empty
    got = {r["report_name"]: r["row_count"] for r in store.report_suite(spark, t, tempfile.mkdtemp()).collect()}
    assert set(got) == set(store.REPORTS)
    assert got["top_rated_listings"] == 0
    for name, fn in store.REPORTS.items():
        assert got[name] == fn(t).count()


def test_reports_over_a_clean_store_skip_deduplication_and_agree(spark):
    from staybase.operators import insights, reports

    t = load_tables(spark, data_dir("odd"))
    out = tempfile.mkdtemp()
    store.quarantine_load(spark, t, out)
    clean = store.kept_store(spark, out)
    plain = dict(clean)  # the same rows, without the knowledge that they are distinct
    for fn in (reports.host_revenue, reports.active_listings_with_ratings, insights.guest_booking_history):
        assert _rows(fn(clean)) == _rows(fn(plain))
    # without the de-duplication the payment key is not even read
    from tests.test_plans import plan

    assert "payment_id" not in plan(reports.payment_status_breakdown(clean))
    assert "payment_id" in plan(reports.payment_status_breakdown(plain))


def test_batch_written_before_a_crash_is_ignored_on_restart(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["booking", "guest", "listing", "admins"])
    stored, _ = _split(t, dt.datetime(2026, 1, 1))
    month = F.trunc(F.col("booking_date").cast("date"), "month")
    batches = [(dt.date(2026, m, 1), t["booking"].where(month == F.lit(dt.date(2026, m, 1)))) for m in range(1, 4)]
    want = _rows(store.batch_sequence_append(spark, stored, batches, tempfile.mkdtemp()))
    out = tempfile.mkdtemp()
    # a batch folder left behind by a run that stopped before recording its decision
    batches[0][1].write.parquet(f"{out}/booking/2026-01-01-interrupted")
    assert _rows(store.batch_sequence_append(spark, stored, batches, out)) == want


def test_a_built_store_is_read_as_free_of_repeats(spark):
    from staybase.operators import reports
    from staybase.plans import jobs
    from staybase.sources.tables import load_store
    from tests.test_plans import plan

    t = load_tables(spark, data_dir("sf0.001"))
    clean = {n: t[n].distinct() for n in t}  # drop repeats so that every table can be accepted
    out = tempfile.mkdtemp() + "/build"
    summary = {r["table_name"]: r["accepted"] for r in store.store_build(spark, clean, out).collect()}
    built = load_store(spark, f"{out}/store", [n for n, ok in summary.items() if ok])
    assert built.deduplicated == {n for n, ok in summary.items() if ok}
    if "payment" in built.deduplicated:
        assert "payment_id" not in plan(reports.payment_status_breakdown(built))
        assert _rows(jobs.payment_status_breakdown(spark, f"{out}/store")) == _rows(
            reports.payment_status_breakdown(t)
        )
    assert load_store(spark, data_dir("sf0.001")).deduplicated == frozenset()


def test_a_damaged_snapshot_is_noticed(spark):
    import pytest

    from staybase.plans.store import check_copy

    source = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    check_copy("table", source.orderBy("k", ascending=False), source)
    for damaged in (source.distinct(), source.limit(0), source.withColumn("k", source.k + 1)):
        with pytest.raises(ValueError, match="differs"):
            check_copy("table", damaged, source)
    moved = spark.createDataFrame([(None, 3)], "a int, b int")
    with pytest.raises(ValueError, match="differs"):  # a value that went from one column to the other
        check_copy("table", moved.selectExpr("b as a", "a as b"), moved)


def test_quarantine_states_every_rule_a_row_breaks(spark):
    t = load_tables(spark, data_dir("odd"))
    out = tempfile.mkdtemp()
    store.quarantine_load(spark, t, out)
    for name in ("users", "amenity"):  # tables without references
        got = store.quarantine_part(spark, out, name, kept=False).select(key_text(SPECS[name].key), F.explode("rules"))
        want = integrity.table_violations({name: t[name].distinct()}, name).select("row_key", "rule")
        assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}


def test_batch_sequence_keeps_the_whole_store(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["booking", "guest", "listing", "admins"])
    stored, new = _split(t, dt.datetime(2026, 1, 1))
    good, bad = new.limit(3).checkpoint(), stored["booking"].limit(2).checkpoint()  # stored already
    out = tempfile.mkdtemp()
    batches = [(dt.date(2026, 1, 1), good), (dt.date(2026, 2, 1), bad)]
    decisions = sorted(store.batch_sequence_append(spark, stored, batches, out).collect())
    want = stored["booking"].union(good) if decisions[0]["accepted"] else stored["booking"]
    assert not decisions[1]["accepted"]
    assert _rows(store.appended_bookings(spark, out)) == _rows(want)
    assert decisions[-1]["rows_after"] == want.count()
