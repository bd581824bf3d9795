"""Change propagation: the mark-booked rule, cascading deletes and their blockers.

Parquet snapshots cannot be updated in place, so every change is a function
from tables to new tables; a job writes the result as a new snapshot. Deletes
follow the declared references: along a cascading reference the child row
goes with its parent, along a blocking reference a surviving child makes the
whole delete refuse. The cascade graph is acyclic (users -> host -> property
-> listing -> listing_amenity), so one pass in parents-first order reaches
every descendant.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybase.functions.exprs import key_text
from staybase.functions.joins import spread_join
from staybase.sources.specs import SPECS
from staybase.sources.tables import Tables, facts


def mark_listings_booked(listing: DataFrame, new_bookings: DataFrame) -> DataFrame:
    """Set a listing's status to 'Booked' when a new booking for it is exactly 'Confirmed'.

    Stay dates do not matter and any earlier status is overwritten; bookings
    naming no listing change nothing. Idempotent and independent of order.
    """
    hits = (
        new_bookings.where(F.col("booking_status") == "Confirmed")
        .select("listing_id")
        .distinct()
        .withColumn("_booked", F.lit(True))
    )
    cols = listing.columns
    return (
        listing.join(hits, "listing_id", "left")
        .withColumn(
            "availability_status",
            F.when(F.col("_booked"), F.lit("Booked")).otherwise(F.col("availability_status")),
        )
        .select(*cols)
    )


def release_booked_listings(listing: DataFrame, booking: DataFrame, as_of: dt.date) -> DataFrame:
    """Set a listing from 'Booked' to 'Available' when no confirmed stay on it ends after ``as_of``."""
    taken = (
        booking.where((F.col("booking_status") == "Confirmed") & (F.col("check_out_date") > F.lit(as_of)))
        .select("listing_id", F.lit(True).alias("_taken"))
        .distinct()
    )
    free = (F.col("availability_status") == "Booked") & F.col("_taken").isNull()
    status = F.when(free, F.lit("Available")).otherwise(F.col("availability_status"))
    return listing.join(taken, "listing_id", "left").withColumn("availability_status", status).select(*listing.columns)


def erase_personal_data(t: Tables) -> dict[str, DataFrame]:
    """The tables users, guest, review and cancellation without the personal data of deactivated users.

    Their names and logins are replaced and what they wrote about themselves or
    their stays becomes NULL. All rows, ids, ratings and amounts stay, and so does
    every reference to a user. Erasing again changes nothing.
    """
    erased = F.col("status") == "Deactivated"
    blank = {
        "full_name": F.lit("Erased user"),
        "email": F.concat(F.lit("erased-"), F.col("user_id").cast("string"), F.lit("@example.invalid")),
        "password": F.lit("erased"),
        "phone": F.lit(None),
        "gender": F.lit(None),
    }
    out = {"users": t["users"].withColumns({c: F.when(erased, v).otherwise(F.col(c)) for c, v in blank.items()})}
    written = {
        "guest": ("user_id", "user_id", "travel_preferences"),
        "review": ("guest_id", "review_id", "comment"),
        "cancellation": ("cancelled_by", "cancellation_id", "reason"),
    }
    for name, (user, key, text) in written.items():
        gone = deactivated_users(t).select(F.col("user_id").alias(user), F.lit(True).alias("_erased"))
        rows = spread_join(t[name], gone, [user], [key], "left")
        out[name] = rows.withColumn(text, F.when(F.col("_erased").isNull(), F.col(text))).select(*t[name].columns)
    return out


def deactivated_users(t: Tables) -> DataFrame:
    """Keys of the users whose status is exactly 'Deactivated'."""
    return t["users"].where(F.col("status") == "Deactivated").select("user_id").distinct()


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rows_with_key(rows: DataFrame, keys: DataFrame, key: list[str], how: str) -> DataFrame:
    """``rows`` whose key is (left_semi) or isn't (left_anti) in ``keys``; NULL key parts match each other."""
    other = keys.select(*[F.col(k).alias(f"_{k}") for k in key])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    return rows.join(other, same, how)


def doomed_keys(t: Tables, seeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys of every row a delete removes, per table, following cascading references.

    ``seeds`` maps a table name to a DataFrame of key columns to delete.
    """
    doomed: dict[str, DataFrame] = {}
    for name, spec in SPECS.items():
        if name not in t:
            continue
        key = list(spec.key)
        parts = []
        if name in seeds:
            parts.append(_rows_with_key(t[name].select(*key), seeds[name], key, "left_semi"))
        for r in spec.refs:
            if r.cascade and r.parent in doomed:
                parent = doomed[r.parent].select(F.col(r.parent_column).alias(r.column))
                parts.append(t[name].select(*key, r.column).join(parent, r.column, "left_semi").select(*key))
        if parts:
            doomed[name] = _union(parts).distinct()
    return doomed


def delete_preview(t: Tables, doomed: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_key) of every doomed row, repeated rows once."""
    frames = [
        d.select(F.lit(name).alias("table_name"), key_text(SPECS[name].key).alias("row_key"))
        for name, d in doomed.items()
    ]
    return _union(frames).distinct()


def delete_blockers(t: Tables, doomed: Mapping[str, DataFrame]) -> DataFrame:
    """Surviving rows whose blocking reference points at a doomed row.

    Columns (table_name, column_name, row_key); any row means the delete
    must be refused.
    """
    frames = []
    for name, spec in SPECS.items():
        if name not in t:
            continue
        key = list(spec.key)
        for r in spec.refs:
            if r.cascade or r.parent not in doomed:
                continue
            parent = doomed[r.parent].select(F.col(r.parent_column).alias(r.column))
            rows = t[name].select(*key, r.column).where(F.col(r.column).isNotNull())
            rows = rows.join(parent, r.column, "left_semi")
            if name in doomed:
                rows = _rows_with_key(rows, doomed[name], key, "left_anti")
            frames.append(
                rows.select(
                    F.lit(name).alias("table_name"),
                    F.lit(r.column).alias("column_name"),
                    key_text(key).alias("row_key"),
                )
            )
    if not frames:
        spark = next(iter(t.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, row_key string")
    return _union(frames).distinct()


def apply_delete(t: Tables, doomed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without their doomed rows (all repeats of a doomed row go)."""
    out = dict(t)
    for name, d in doomed.items():
        out[name] = _rows_with_key(t[name], d, list(SPECS[name].key), "left_anti")
    return out


def offboarding_requests(t: Tables) -> DataFrame:
    """Host user ids whose users row is exactly 'Deactivated'."""
    return (
        t["host"]
        .select(F.col("user_id").alias("request_id"))
        .join(deactivated_users(t).select(F.col("user_id").alias("request_id")), "request_id", "left_semi")
        .distinct()
    )


def offboarding_blockers(t: Tables, requests: DataFrame) -> DataFrame:
    """Per request user: the number of distinct surviving rows that block its delete.

    A booking blocks when its guest or approving admin is the user or its
    listing belongs to the user; a review when its guest is the user or its
    listing belongs to the user; a cancellation when the user cancelled it.
    """
    listings = (
        t["property"]
        .select("property_id", F.col("host_id").alias("request_id"))
        .join(requests, "request_id", "left_semi")
        .join(t["listing"].select("listing_id", "property_id"), "property_id")
        .select("listing_id", "request_id")
    )

    def by_user(df: DataFrame, table: str, key: str, column: str) -> DataFrame:
        return (
            df.select(key, F.col(column).alias("request_id"))
            .join(requests, "request_id", "left_semi")
            .select("request_id", F.lit(table).alias("t"), F.col(key).alias("k"))
        )

    def by_listing(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.select(key, "listing_id").join(listings, "listing_id").select(
            "request_id", F.lit(table).alias("t"), F.col(key).alias("k")
        )

    booking = facts(t, "booking", ["booking_id", "guest_id", "admin_id", "listing_id"])
    review = facts(t, "review", ["review_id", "guest_id", "listing_id"])
    rows = _union(
        [
            by_user(booking, "booking", "booking_id", "guest_id"),
            by_user(booking, "booking", "booking_id", "admin_id"),
            by_listing(booking, "booking", "booking_id"),
            by_user(review, "review", "review_id", "guest_id"),
            by_listing(review, "review", "review_id"),
            by_user(t["cancellation"], "cancellation", "cancellation_id", "cancelled_by"),
        ]
    ).distinct()
    counts = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("blockers"))
    return requests.join(counts, "request_id", "left").select(
        F.col("request_id").alias("user_id"),
        F.coalesce(F.col("blockers"), F.lit(0)).cast("bigint").alias("blockers"),
    )
