"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from staybase.sources.specs import TABLE_NAMES
from staybase.sources.tables import table_path


def duck(root: str, sql: str, names=(*TABLE_NAMES, "listing_previous", "listing_price_history")) -> list[tuple]:
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{table_path(root, n)}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v).quantize(decimal.Decimal("0.01"))))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _same(a, b) -> bool:
    if a[0] == b[0] == "f" and None not in (a[1], b[1]):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, duck_rows, ordered: bool = False) -> None:
    got = norm_rows([tuple(r) for r in spark_df.collect()])
    want = norm_rows(duck_rows)
    if not ordered:
        key = repr
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert all(map(_same, a, b)), f"row {i}: {a} != {b}"
