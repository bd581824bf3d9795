"""Further reports against the SQL that states their results, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from staybase.operators import insights, insights_sql, stays
from staybase.sources.tables import load_tables
from tests.compare import assert_same, duck
from tests.conftest import data_dir

NEEDS_MORE_THAN_TABLES = {"STAY_PRICE_AT_BOOKING"}  # compared in test_jobs_sql.py
NAMES = {n for n in dir(insights_sql) if n.isupper() and not n.startswith("_")} - NEEDS_MORE_THAN_TABLES


def _fn(name: str):
    return getattr(insights, name, None) or getattr(stays, name)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n.lower() for n in NAMES))
def test_insight_matches_sql(spark, sf, name):
    root = data_dir(sf)
    got = _fn(name)(load_tables(spark, root))
    want = duck(root, getattr(insights_sql, name.upper()))
    assert_same(got, want)
