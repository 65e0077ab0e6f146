"""Payload normalization, pending cities and incremental loads on small made-up payloads."""

from __future__ import annotations

import datetime as dt

import pytest
from climetric.schemas import CATALOG_SCHEMA

FETCHED = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def payload(fetch_id, city, days, status=200, **arrays):
    """A made-up API response; arrays default to plausible values, one per day."""
    n = len(days)
    base = {
        "temperature_2m_max": [20.0] * n, "temperature_2m_min": [10.0] * n, "temperature_2m_mean": [15.0] * n,
        "precipitation_sum": [0.0] * n, "windspeed_10m_max": [36.0] * n,
        "relative_humidity_2m_mean": [50.0] * n, "surface_pressure_mean": [1000.0] * n, "weathercode": [0] * n,
    }
    base.update(arrays)
    daily = None if status != 200 else dict(time=days, **base)
    return (fetch_id, city, 31.0, 117.5, "Asia/Shanghai", "2020-01-01", "2025-12-31", status, FETCHED, daily)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([("A", 31.07, 117.52, 42.0, "Asia/Shanghai"),
                                  ("B", 30.0, 100.0, 1500.0, "Asia/Shanghai")], CATALOG_SCHEMA)


def test_default_catalog(spark):
    from climetric.sources.tables import default_city_catalog

    cat = default_city_catalog(spark)
    assert cat.count() == 10 and cat.select("city").distinct().count() == 10
    assert cat.where("city = '北京'").first()["lat"] == 39.90
