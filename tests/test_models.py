"""Held-out quality of the two models on the largest sample store."""

from __future__ import annotations

import numpy as np
import pytest

from staybase.plans import jobs
from staybase.sources.specs import SPECS
from staybase.sources.tables import load_table, table_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.1")


def test_cancellation_risk_ranks_and_is_calibrated(spark, root):
    status = load_table(spark, SPECS["booking"], table_path(root, "booking")).select("booking_id", "booking_status").distinct()
    rows = jobs.cancellation_risk_model(spark, root).join(status, "booking_id").toPandas()
    cancelled = (rows.booking_status == "Cancelled").to_numpy()
    ranks = rows.cancel_probability.rank().to_numpy()
    n = cancelled.sum()
    auc = (ranks[cancelled].sum() - n * (n + 1) / 2) / (n * (~cancelled).sum())
    assert auc >= 0.62
    assert abs(rows.cancel_probability.mean() - cancelled.mean()) < 0.03


def test_suggested_prices_beat_the_city_median(spark, root):
    listing = load_table(spark, SPECS["listing"], table_path(root, "listing"))
    place = load_table(spark, SPECS["property"], table_path(root, "property")).select("property_id", "city")
    priced = listing.where("price_per_night > 0").join(place, "property_id").select("listing_id", "city", "price_per_night")
    rows = priced.toPandas().merge(jobs.nightly_price_model(spark, root).toPandas(), on="listing_id", how="left")
    price = np.log(rows.price_per_night.astype(float))
    known = rows.suggested_price.isna()
    median = price[known].groupby(rows.city[known].fillna("?")).median()
    baseline = rows.city.fillna("?").map(median).fillna(price[known].median())
    error = (np.log(rows.suggested_price) - price)[~known].abs().median()
    assert error <= 0.28 and error <= 0.85 * (baseline - price)[~known].abs().median()


def test_demand_forecast_beats_last_year(spark, root):
    cols = ["booking_id", "listing_id", "check_in_date", "booking_date", "booking_status"]
    booking = load_table(spark, SPECS["booking"], table_path(root, "booking")).select(*cols).distinct()
    place = load_table(spark, SPECS["property"], table_path(root, "property")).select("property_id", "city")
    listing = load_table(spark, SPECS["listing"], table_path(root, "listing")).select("listing_id", "property_id")
    stays = booking.where("booking_status in ('Confirmed', 'Completed')").join(listing, "listing_id").join(place, "property_id")
    started = stays.selectExpr("city", "year(check_in_date) y", "month(check_in_date) m").groupBy("city", "y", "m").count().toPandas()
    started = started.set_index(["city", "y", "m"])["count"].to_dict()
    rows = jobs.city_demand_forecast(spark, root).toPandas()
    known = {r.city for r in stays.where("booking_date < '2025-01-01' and city is not null").select("city").distinct().collect()}
    assert set(rows.city) == known and len(rows) == 12 * len(known) and (rows.expected_stays >= 0).all()
    actual, before = (
        np.array([started.get((c, y, d.month), 0) for c, d in zip(rows.city, rows.month, strict=True)]) for y in (2025, 2024)
    )
    error = np.abs(rows.expected_stays - actual).sum()
    assert error <= 0.15 * actual.sum() and error <= np.abs(before - actual).sum()
    assert error <= 0.11 * actual.sum()
