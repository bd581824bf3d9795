"""Deletes on small hand-built tables: previews, blockers, refusal, and no dangling references after a delete."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from staybase.operators import changes, integrity
from staybase.sources.specs import SPECS


def _tables(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), SPECS[n].struct) for n in SPECS}


def _user(uid, status):
    # made-up account for the test
    return (uid, f"user {uid}", f"u{uid}@example.test", None, "hash", None, None, status)


def _store(spark, with_booking: bool):
    users = [_user(1, "Active"), _user(2, "Deactivated"), _user(3, "Active")]
    host = [(2, None, Decimal("4.5"), "Verified")]
    guest = [(3, 0, None)]
    prop = [(10, 2, "Flat", None, None, "X", "Y", None, None, None, None)]
    listing = [(100, 10, None, "Available", Decimal("50.00"), 2, 1, 1, None)]
    amenity = [(7, "Wi-Fi", None)]
    la = [(100, 7), (100, 7)]  # an exact repeat goes with its listing too
    booking = (
        [(1000, 3, 100, dt.date(2026, 1, 1), dt.date(2026, 1, 3), None, 1, "Confirmed", Decimal("100.00"), None)]
        if with_booking
        else []
    )
    return _tables(
        spark, users=users, host=host, guest=guest, property=prop, listing=listing, amenity=amenity,
        listing_amenity=la, booking=booking,
    )


def _doomed(t):
    return changes.doomed_keys(t, {"users": changes.deactivated_users(t)})


def test_preview_follows_every_cascade(spark):
    t = _store(spark, with_booking=False)
    got = {tuple(r) for r in changes.delete_preview(t, _doomed(t)).collect()}
    assert got == {("users", "2"), ("host", "2"), ("property", "10"), ("listing", "100"), ("listing_amenity", "100|7")}


def test_booking_on_a_doomed_listing_blocks(spark):
    t = _store(spark, with_booking=True)
    got = {tuple(r) for r in changes.delete_blockers(t, _doomed(t)).collect()}
    assert got == {("booking", "listing_id", "1000")}


def test_accepted_delete_removes_exactly_the_closure(spark):
    t = _store(spark, with_booking=False)
    doomed = _doomed(t)
    assert changes.delete_blockers(t, doomed).isEmpty()
    after = changes.apply_delete(t, doomed)
    assert after["users"].count() == 2 and after["listing_amenity"].count() == 0
    assert after["amenity"].count() == 1
    refs = [r for r in integrity.check_foreign_keys(after).collect()]
    assert refs == []


def test_offboarding_counts_distinct_blockers(spark):
    t = _store(spark, with_booking=True)
    # user 2 hosts listing 100; booking 1000 is on it; a review of it also blocks
    t["review"] = spark.createDataFrame([(5000, 1000, 3, 100, 5, None, None)], SPECS["review"].struct)
    req = changes.offboarding_requests(t)
    got = {tuple(r) for r in changes.offboarding_blockers(t, req).collect()}
    assert got == {(2, 2)}


def test_cascade_delete_job_writes_new_snapshots_when_nothing_blocks(spark, tmp_path):
    from staybase.plans import jobs
    from staybase.sources.tables import table_path

    t = _store(spark, with_booking=False)
    root = str(tmp_path / "store")
    for name, df in t.items():
        df.write.parquet(table_path(root, name))
    got = {r["table_name"]: r for r in jobs.cascade_delete(spark, root).collect()}
    assert not any(r["refused"] for r in got.values())
    assert (got["users"]["rows_before"], got["users"]["rows_after"]) == (3, 2)
    assert (got["listing_amenity"]["rows_before"], got["listing_amenity"]["rows_after"]) == (2, 0)
    assert (got["amenity"]["rows_before"], got["amenity"]["rows_after"]) == (1, 1)

    blocked_root = str(tmp_path / "blocked")
    for name, df in _store(spark, with_booking=True).items():
        df.write.parquet(table_path(blocked_root, name))
    got = {r["table_name"]: r for r in jobs.cascade_delete(spark, blocked_root).collect()}
    assert all(r["refused"] and r["rows_before"] == r["rows_after"] for r in got.values())


def test_offboarding_deletes_only_unblocked_hosts(spark):
    t = _store(spark, with_booking=True)  # host 2's listing 100 has a booking: blocked
    t["users"] = t["users"].unionByName(spark.createDataFrame([_user(4, "Deactivated")], SPECS["users"].struct))
    t["host"] = t["host"].unionByName(spark.createDataFrame([(4, None, None, "Pending")], SPECS["host"].struct))
    t["property"] = t["property"].unionByName(
        spark.createDataFrame([(11, 4, "Hut", None, None, None, None, None, None, None, None)], SPECS["property"].struct)
    )
    summary = {r["user_id"]: (r["blockers"], r["blockers"] == 0) for r in
               changes.offboarding_blockers(t, changes.offboarding_requests(t)).collect()}
    assert summary == {2: (1, False), 4: (0, True)}
    deleted = spark.createDataFrame([(4,)], "user_id bigint")
    after = changes.apply_delete(t, changes.doomed_keys(t, {"users": deleted}))
    assert sorted(r[0] for r in after["users"].select("user_id").collect()) == [1, 2, 3]
    assert sorted(r[0] for r in after["property"].select("property_id").collect()) == [10]


def test_rows_with_a_missing_key_part_go_with_their_parent(spark, tmp_path):
    from staybase.plans import jobs
    from staybase.sources.tables import table_path

    t = _store(spark, with_booking=False)
    t["listing_amenity"] = t["listing_amenity"].unionByName(
        spark.createDataFrame([(100, None), (999, None)], SPECS["listing_amenity"].struct)
    )
    after = changes.apply_delete(t, _doomed(t))
    assert [tuple(r) for r in after["listing_amenity"].collect()] == [(999, None)]

    root = str(tmp_path / "store")
    for name, df in t.items():
        df.write.parquet(table_path(root, name))
    got = {r["table_name"]: r for r in jobs.cascade_delete(spark, root).collect()}
    assert got["listing_amenity"]["rows_after"] == 1
