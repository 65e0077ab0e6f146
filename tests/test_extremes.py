"""Return levels, gaps, elevation-adjusted validation and reconciled days on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from climetric.operators import daily, extremes, history, quality
from climetric.schemas import CATALOG_SCHEMA
from tests.helpers import LOADED, raw_rows


def test_return_levels_recover_a_gumbel_distribution(spark):
    # yearly maxima at the middle of equal shares of a distribution with location 40 and scale 12
    shares = (np.arange(2000) + 0.5) / 2000
    rows = [("A", dt.date(1 + i, 7, 1), 40 - 12 * math.log(-math.log(p))) for i, p in enumerate(shares.tolist())]
    rows += [("A", dt.date(5, 1, 1), 0.0), ("B", dt.date(2020, 1, 1), 5.0), ("C", None, 5.0)]
    got = {r["city"]: r for r in extremes.rainfall_return_levels(spark.createDataFrame(rows, "city string, date date, precipitation double")).collect()}
    a = got["A"]
    assert a["years"] == 2000 and a["location"] == pytest.approx(40, abs=0.1) and a["scale"] == pytest.approx(12, abs=0.1)
    assert a["level_100"] == pytest.approx(40 - 12 * math.log(-math.log(0.99)), rel=0.01)
    assert got["B"]["years"] == 1 and got["B"]["scale"] is None and set(got) == {"A", "B"}


def test_gaps_between_clean_days(spark):
    days = ["2020-12-30", "2020-12-30", "2021-01-03", "2021-01-05", "2021-01-06"]
    clean = quality.clean_observations(raw_rows(spark, [{"date": d} for d in days] + [{"city": "B"}]))
    assert [tuple(r) for r in daily.station_gap_report(clean).collect()] == [("A", dt.date(2020, 12, 31), dt.date(2021, 1, 2), 3)]
    assert daily.station_gap_report(clean, 0).count() == 2


def test_high_cities_keep_rows_at_their_pressure(spark):
    catalog = spark.createDataFrame([("high", 0.0, 0.0, 3000.0, "UTC"), ("low", 0.0, 0.0, 10.0, "UTC"), ("unknown", 0.0, 0.0, None, "UTC")], CATALOG_SCHEMA)
    rows = [{"city": "high", "pressure": "700.0"}, {"city": "high", "pressure": "1000.0"}, {"city": "low", "pressure": "700.0"},
            {"city": "low"}, {"city": "unknown"}, {"city": "elsewhere"}, {"city": "high", "pressure": "700.0", "humidity": "abc"}]
    report = quality.elevation_adjusted_report(quality.elevation_validity(raw_rows(spark, rows), catalog))
    assert {tuple(r) for r in report.collect()} == {(3000, 3, 1, 1, 1, 1), (0, 2, 1, 1, 0, 0), (None, 2, 2, 2, 0, 0)}


def test_reconciled_days_take_the_latest_source(spark):
    clean = quality.clean_observations(raw_rows(spark, [{"temp_avg": "1.0"}, {"date": "2020-01-02", "temp_avg": "2.0"}]))
    payloads = spark.createDataFrame([(1, LOADED), (2, LOADED + dt.timedelta(days=1))], "fetch_id long, fetched_at timestamp")
    values = clean.limit(1).select(*[F.col(c) for c in clean.columns if c not in ("date", "temp_avg", "loaded_at", "pressure")])
    api = spark.createDataFrame([(1, dt.date(2020, 1, 1), 7.0, 1000.0), (2, dt.date(2020, 1, 2), 8.0, 1000.0), (2, dt.date(2020, 1, 3), 9.0, 1000.0),
                                 (2, dt.date(2020, 1, 1), 9.0, None)], "fetch_id long, date date, temp_avg double, pressure double").crossJoin(values)
    got = {r["date"].day: (r["source"], r["temp_avg"]) for r in history.reconcile_observations(clean, api, payloads).collect()}
    assert got == {1: ("raw", 1.0), 2: ("api", 8.0), 3: ("api", 9.0)}
