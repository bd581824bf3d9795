"""Integrity checks against the SQL that states their results, and on small planted faults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staybase.functions import joins
from staybase.operators import integrity, integrity_sql
from staybase.sources.specs import SPECS
from staybase.sources.tables import load_tables
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CHECKS = [
    "check_not_null",
    "check_enum",
    "check_range",
    "check_stay_dates",
    "check_text_lengths",
    "check_primary_key",
    "check_unique",
    "check_foreign_keys",
    "integrity_report",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql(spark, sf, name):
    root = data_dir(sf)
    got = getattr(integrity, name)(load_tables(spark, root))
    want = duck(root, getattr(integrity_sql, name.upper()))
    assert_same(got, want)


def _tables(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), SPECS[n].struct) for n in SPECS}


def test_planted_faults(spark):
    users = [
        (1, "Ana", "a@x", None, "h", "Female", None, "Active"),
        (2, "Bo", "a@x", None, "h", "female", None, None),  # shared email, odd case gender
        (2, "Bo", "a@x", None, "h", "female", None, None),  # exact repeat of user 2
        (3, None, "c@x", None, "h", None, None, "Active "),  # missing name, trailing space
    ]
    guest = [(1, -5, None), (9, 0, None)]  # negative points; guest 9 has no users row
    booking = [
        (10, 1, 77, dt.date(2026, 1, 2), dt.date(2026, 1, 2), None, 0, "Confirmed", Decimal("5.00"), None),
    ]
    t = _tables(spark, users=users, guest=guest, booking=booking)
    got = {tuple(r) for r in integrity.integrity_report(t).collect()}
    assert ("users", "unique:email", "1") in got
    assert ("users", "unique:email", "2") in got
    assert ("users", "primary_key:repeat", "2") in got
    assert ("users", "enum:gender", "2") in got
    assert ("users", "enum:status", "3") in got
    assert ("users", "not_null:full_name", "3") in got
    assert ("guest", "range:loyalty_points", "1") in got
    assert ("guest", "foreign_key:user_id", "9") in got
    assert ("booking", "stay_dates", "10") in got
    assert ("booking", "range:no_of_guests", "10") in got
    assert ("booking", "foreign_key:listing_id", "10") in got
    # NULL passes every CHECK and reference
    assert not any(r[0] == "users" and r[2] == "1" and r[1] != "unique:email" for r in got)


def test_clean_tables_have_no_violations(spark):
    users = [(1, "Ana", "a@x", None, "h", "Female", None, "Active")]
    guest = [(1, 0, None)]
    assert integrity.integrity_report(_tables(spark, users=users, guest=guest)).count() == 0


def test_overlapping_stays_and_repeat_payments_are_not_violations(spark):
    users = [(1, "Ana", "a@x", None, "h", None, None, "Active"), (2, "Bo", "b@x", None, "h", None, None, "Active")]
    guest = [(1, 0, None)]
    host = [(2, None, None, "Verified")]
    prop = [(10, 2, "Flat", None, None, None, None, None, None, None, None)]
    listing = [(100, 10, None, "Available", Decimal("50.00"), 2, 1, 1, None)]
    stay = (dt.date(2026, 1, 1), dt.date(2026, 1, 5))
    booking = [
        (1000, 1, 100, *stay, None, 1, "Confirmed", Decimal("1.00"), None),
        (1001, 1, 100, dt.date(2026, 1, 3), dt.date(2026, 1, 6), None, 3, "Confirmed", Decimal("999.00"), None),
    ]
    payment = [
        (1, 1000, Decimal("1.00"), None, None, "Completed", "T1"),
        (2, 1000, Decimal("1.00"), None, None, "Completed", "T2"),
    ]
    t = _tables(spark, users=users, guest=guest, host=host, property=prop, listing=listing, booking=booking, payment=payment)
    assert integrity.integrity_report(t).count() == 0


def test_violations_of_a_table_ignore_unrelated_tables(spark):
    t = load_tables(spark, data_dir("odd"))
    cut = dict(t)
    for unrelated in ("payment", "review", "cancellation", "amenity", "listing_amenity"):
        cut[unrelated] = t[unrelated].limit(0)  # emptied: none of them is a parent of users or booking
    for table in ("users", "booking"):
        a = sorted(tuple(r) for r in integrity.table_violations(t, table).collect())
        b = sorted(tuple(r) for r in integrity.table_violations(cut, table).collect())
        assert a == b and a


def _tasks(rows) -> int:
    return rows.select(F.spark_partition_id()).distinct().count()


def test_keys_of_a_large_table_are_compared_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 300)
    users = spark.range(2000).select((F.col("id") % 1000).alias("user_id"))
    repeated = integrity.repeated_keys(users, SPECS["users"])
    assert repeated.count() == 1000 and _tasks(repeated) > 3


def test_references_to_a_large_table_are_compared_in_many_tasks(spark, monkeypatch):
    for module in (joins, integrity):
        monkeypatch.setattr(module, "TASK_ROWS", 300)
    guests = spark.range(2000).select(F.col("id").alias("user_id"))
    users = spark.range(1000).select(F.col("id").alias("user_id"))
    missing = integrity.keys_without_parent(guests, SPECS["guest"], "user_id", users)
    assert missing.count() == 1000 and _tasks(missing) > 3


def test_unique_values_of_a_large_table_are_counted_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 300)
    users = spark.range(2000).select(F.col("id").alias("user_id"), F.concat(F.lit("made-up"), F.col("id") % 1000).alias("email"))
    shared = integrity.shared_values(users, "email", 2000)
    assert shared.count() == 1000 and _tasks(shared) > 3
    assert integrity.keys_sharing(users, SPECS["users"], "email").count() == 2000
