"""Dated versions of a table merged from its snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from staybase.plans.versions import merge_snapshot, versions
from staybase.sources.tables import fresh_folder

JAN, FEB, MAR = (dt.date(2026, m, 1) for m in (1, 2, 3))
COLUMNS = "id long, `a b` string, n int"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions_follow_each_state(spark):
    folder = fresh_folder(spark, "test-versions")
    shots = {
        JAN: [(1, "x", None), (2, "é", 1), (3, "gone", 1), (4, None, None), (4, None, None)],
        FEB: [(1, "x", None), (2, "é", 1), (4, None, 0), (5, "new", 1)],
        MAR: [(1, "x", None), (2, "é", 1), (4, None, 0)],
    }
    like = spark.createDataFrame([], COLUMNS)
    assert versions(like, folder).count() == 0
    for day, shot in shots.items():
        merge_snapshot(spark.createDataFrame(shot, COLUMNS), day, folder)
    want = [
        (1, "x", None, JAN, None), (2, "é", 1, JAN, FEB), (2, "é", 1, FEB, MAR), (2, "é", 1, MAR, None), (3, "gone", 1, JAN, FEB),
        (4, None, None, JAN, FEB), (4, None, 0, FEB, None), (5, "new", 1, FEB, MAR),
    ]
    assert rows(versions(like, folder)) == sorted(want, key=repr)
    for day, shot in shots.items():
        assert rows(versions(like, folder, day).select(like.columns)) == sorted(set(shot), key=repr)
    merge_snapshot(spark.createDataFrame(shots[MAR], COLUMNS), MAR, folder)
    assert rows(versions(like, folder)) == sorted(want, key=repr)
    with pytest.raises(ValueError, match="before"):
        merge_snapshot(like, FEB, folder)


def test_a_snapshot_can_be_corrected_and_lost_runs_dont_count(spark):
    folder = fresh_folder(spark, "test-versions")
    shot = lambda *rows: spark.createDataFrame(list(rows), COLUMNS)
    merge_snapshot(shot((1, "a", 1), (2, "b", 1)), JAN, folder)
    merge_snapshot(shot((1, "wrong", 1)), FEB, folder)
    shot((9, "lost", 9)).write.parquet(f"{folder}/merged/merge={FEB}-interrupted/ended=false")
    merge_snapshot(shot((1, "a", 1), (2, "c", 1)), FEB, folder)
    want = [(1, "a", 1, JAN, None), (2, "b", 1, JAN, FEB), (2, "c", 1, FEB, None)]
    assert rows(versions(shot((0, "", 0)), folder)) == want
