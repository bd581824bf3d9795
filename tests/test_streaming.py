"""Streams over arriving files: restarts lose and repeat nothing, results equal batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from staybase.operators import changes, reports
from staybase.sources.specs import SPECS
from staybase.sources.tables import load_table, load_tables, table_path
from staybase.streaming import feeds
from staybase.streaming import reports as stream_reports
from tests.compare import assert_same, norm_rows
from tests.conftest import data_dir


def _arrivals(name: str, parts: int):
    """The rows of a stored table cut into ``parts`` arrival files, in stored order,
    with the first row repeated in the last file (an exact late copy)."""
    table = pq.read_table(table_path(data_dir("sf0.001"), name))
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    chunks[-1] = chunks[-1].__class__.from_batches(chunks[-1].to_batches() + table.slice(0, 1).to_batches())
    return chunks


def _land(folder: str, chunk, i: int) -> None:
    pq.write_table(chunk, os.path.join(folder, f"part-{i:04d}.parquet"))


def test_landing_survives_restarts(spark):
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    chunks = _arrivals("booking", 3)
    for i, c in enumerate(chunks):
        _land(src, c, i)
        out = feeds.land(spark, "booking", src, f"{work}/store", f"{work}/ckpt", max_files=1)
    expected = load_table(spark, SPECS["booking"], src)
    assert out.count() == sum(c.num_rows for c in chunks)
    assert_same(out, [tuple(r) for r in expected.collect()])
    # a rerun with nothing new changes nothing
    again = feeds.land(spark, "booking", src, f"{work}/store", f"{work}/ckpt")
    assert again.count() == out.count()


def test_streamed_trend_equals_batch_after_restarts(spark):
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i, c in enumerate(_arrivals("booking", 4)):
        _land(src, c, i)
        got = stream_reports.stream_monthly_booking_trend(spark, src, work)
    t = {"booking": load_table(spark, SPECS["booking"], src)}
    assert_same(got, [tuple(r) for r in reports.monthly_booking_trend(t).collect()])


def test_streamed_host_revenue_equals_batch(spark):
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    t = load_tables(spark, data_dir("sf0.001"))
    for i, c in enumerate(_arrivals("booking", 2)):
        _land(src, c, i)
        got = stream_reports.stream_host_revenue(spark, t, src, work)
    assert_same(got, [tuple(r) for r in reports.host_revenue(t).collect()])


def test_streamed_marks_equal_batch_for_any_split(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["listing", "booking"])
    want = norm_rows(changes.mark_listings_booked(t["listing"], t["booking"]).collect())
    for parts in (1, 3):
        src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
        for i, c in enumerate(_arrivals("booking", parts)):
            _land(src, c, i)
            got = feeds.listings_booked(spark, t["listing"], src, f"{work}/marks", f"{work}/ckpt")
        assert sorted(norm_rows(got.collect()), key=repr) == sorted(want, key=repr)


def test_mark_booked_is_idempotent_and_order_free(spark):
    t = load_tables(spark, data_dir("sf0.001"), ["listing", "booking"])
    once = changes.mark_listings_booked(t["listing"], t["booking"])
    twice = changes.mark_listings_booked(once, t["booking"])
    shuffled = changes.mark_listings_booked(t["listing"], t["booking"].orderBy("booking_date", ascending=False))
    a, b, c = (sorted(norm_rows(x.collect()), key=repr) for x in (once, twice, shuffled))
    assert a == b == c


def test_continuous_feed_publishes_while_running(spark):
    from staybase.streaming.feeds import AggregateFeed, stream_source

    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i, c in enumerate(_arrivals("payment", 2)):
        _land(src, c, i)
    feed = AggregateFeed(
        spark, work, dedup_keys=["payment_id"], group_keys=["payment_status"],
        aggs=[F.count(F.lit(1)).alias("n")], prepare=lambda s: s.select("payment_id", "payment_status"),
    )
    q = feed.start(stream_source(spark, "payment", src), every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    total = sum(r["n"] for r in feed.current().collect())
    assert total == load_table(spark, SPECS["payment"], src).select("payment_id").distinct().count()


def test_streamed_reports_are_empty_before_the_first_file(spark, tmp_path):
    from staybase.streaming.reports import stream_payment_status

    source = tmp_path / "arriving"
    source.mkdir()
    got = stream_payment_status(spark, str(source), str(tmp_path / "feed"))
    assert got.columns == ["payment_status", "payment_count", "total_amount"] and got.count() == 0


def test_bursts_are_the_same_for_any_division_and_after_restarts(spark):
    found = []
    for parts in (1, 4):
        src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
        chunks = _arrivals("booking", parts)
        for i, c in enumerate(reversed(chunks)):  # late bookings join runs that were told apart before
            _land(src, c, i)
            got = stream_reports.stream_booking_bursts(spark, src, work, gap="240 hours", least=2)
        found.append(norm_rows(got.collect()))
    assert sorted(found[0]) == sorted(found[1]) and found[0]


def test_a_trigger_writes_what_changed_and_folders_are_merged(spark):
    def feed(root):
        return feeds.AggregateFeed(spark, root, ["payment_id"], ["booking_id"], [F.count("*").alias("n"), F.max("amount").alias("most")])

    table = pq.read_table(table_path(data_dir("sf0.001"), "payment"))
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    cuts = [0, table.num_rows - 60, *range(table.num_rows - 50, table.num_rows + 1, 10)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        _land(src, table.slice(a, b - a), i)
        running = feed(work)
        running.run(feeds.stream_source(spark, "payment", src))
    parts = running._parts()
    sizes = [p["n"] for p in parts]
    assert sizes[-1] > 100 and sum(sizes[:-1]) <= 60 and len(sizes) < 5  # the large first folder was left alone
    rows = load_table(spark, SPECS["payment"], src).dropDuplicates(["payment_id"])
    want = [tuple(r) for r in rows.groupBy("booking_id").agg(F.count("*"), F.max("amount")).collect()]
    assert_same(running.current(), want)

    # an epoch that was logged but not finished runs again: its rows count once
    last = parts[0]["epoch"]
    running._write_epoch(running.current(), last)
    assert_same(running.current(), want)
