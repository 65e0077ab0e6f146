"""Steady periods, droughts, locally unusual days and streamed heat spells, each against a plain version."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from climetric.operators import spells
from climetric.operators.change_points import best_segments, climate_change_points
from climetric.operators.drought import drought_monitor, fit_gamma, gamma_tails, precipitation_index
from climetric.operators.extremes import local_extreme_days
from climetric.operators.quality import clean_observations
from climetric.session import job_dir
from climetric.streaming import jobs as streams
from tests.helpers import raw_rows


def cost(values, borders, penalty):
    parts = [values[a:b] for a, b in zip((0, *borders), (*borders, len(values)))]
    return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), min(map(len, parts))


def test_segments_equal_an_exhaustive_search():
    rng = np.random.default_rng(4)
    for n in (1, 2, 5, 6, 9, 13):
        for _ in range(8):
            values = rng.normal(size=n) + (np.arange(n) > rng.integers(n)) * 3
            options = [cost(values, b, 1.5) for k in range(n) for b in combinations(range(1, n), k)]
            best = min(c for c, shortest in options if shortest >= 3 or n < 3)
            number = best_segments(values, 3, 1.5)
            found, shortest = cost(values, np.flatnonzero(np.diff(number)) + 1, 1.5)
            assert found == pytest.approx(best if n >= 3 else found) and shortest >= min(3, n) and number[0] == 1


def test_change_points_of_cities(spark):
    start = dt.date(2000, 1, 1)
    rows = [("A", start + dt.timedelta(days=d), 0.0 if d < 366 + 365 else 4.0) for d in range(366 + 3 * 365)]
    rows += [("A", None, 99.0), ("B", start, 1.5)]
    got = climate_change_points(spark.createDataFrame(rows, "city string, date date, anomaly double")).orderBy("city", "segment").collect()
    assert [tuple(r) for r in got] == [
        ("A", 1, start, dt.date(2001, 12, 1), 24, 0.0, None), ("A", 2, dt.date(2002, 1, 1), dt.date(2003, 12, 1), 24, 4.0, 4.0),
        ("B", 1, start, start, 1, 1.5, None)]


def test_gamma_distribution():
    assert gamma_tails(1, 2.0) == pytest.approx((1 - math.exp(-2), math.exp(-2)))  # exponential
    assert gamma_tails(3, 9.0)[1] == pytest.approx(math.exp(-9) * (1 + 9 + 40.5))
    assert gamma_tails(9999, 10100) == pytest.approx(gamma_tails(10001, 10102), abs=1e-3)
    shape, scale = fit_gamma(np.random.default_rng(1).gamma(2.5, 30, 200_000))
    assert shape == pytest.approx(2.5, rel=0.02) and scale == pytest.approx(30, rel=0.02)
    assert precipitation_index(np.array([0, 5, 5])) == [None] * 3
    index = precipitation_index(np.array([0.0, 0.0, 10.0, 20.0]))
    assert index[:2] == [0.0, 0.0] and 0 < index[2] < index[3]  # half of the totals are zero


def test_droughts_end_at_missing_months(spark):
    rows = [("A", dt.date(y, m, 1), float((y * 7 + m * 3) % 11 * 10 if y != 2005 else 1)) for y in range(2000, 2010) for m in range(1, 13)
            if (y, m) != (2005, 8)]
    got = {(r["year"], r["month"]): r for r in drought_monitor(spark.createDataFrame(rows, "city string, date date, precipitation double")).collect()}
    assert (2000, 2) not in got and not {(2005, 8), (2005, 9), (2005, 10)} & set(got) and len(got) == 120 - 2 - 3
    assert got[2005, 5]["total_precipitation"] == 3.0 and got[2005, 5]["spi"] < -1 and got[2005, 5]["drought"]
    for (y, m), r in got.items():
        run = [r]
        for step in (1, -1):
            at = y * 12 + m - 1 + step
            while (near := got.get((at // 12, at % 12 + 1))) and near["spi"] < 0:
                run.append(near)
                at += step
        assert r["drought"] == (r["spi"] < 0 and min(x["spi"] for x in run) <= -1)


def test_locally_unusual_days_equal_a_plain_count(spark):
    rng = random.Random(5)
    dates = [dt.date(y, 1, 1) + dt.timedelta(days=d) for y in range(2003, 2009) for d in (*range(6), *range(55, 62), 363, 364)]
    rows = [("A", d, rng.choice([None, *map(float, range(12))]), float(rng.randrange(9))) for d in dates]
    got = {r["year"]: r for r in local_extreme_days(spark.createDataFrame(rows, "city string, date date, temp_max double, temp_min double")).collect()}

    def unusual(at: int, column: int) -> int:
        d = rows[at][1]
        same = [e for y in range(2002, 2010) for e in [dt.date(y, 1, 1) + dt.timedelta(days=k) for k in range(366)] if (e.month, e.day) == (d.month, d.day)]
        values = sorted(r[column] for r in rows if r[column] is not None and any(abs((r[1] - e).days) <= 2 for e in same))
        low, high = (next(v for v in values if 10 * sum(x <= v for x in values) >= k * len(values)) for k in (1, 9))
        v = rows[at][column]
        return 0 if v is None else (v > high) - (v < low)

    for year in range(2003, 2009):
        own = [k for k, r in enumerate(rows) if r[1].year == year]
        highs, lows = [unusual(k, 2) for k in own], [unusual(k, 3) for k in own]
        assert tuple(got[year])[2:] == (len(own), highs.count(1), highs.count(-1), lows.count(1), lows.count(-1))


def test_streamed_heat_spells_in_any_order(spark):
    rng, base = random.Random(8), job_dir(spark, "stream-test")
    hot = [d for d in range(60) if rng.random() < 0.75]
    rows = [{"city": c, "date": str(dt.date(2020, 7, 1) + dt.timedelta(days=d)), "temp_max": str(36.0 + d % 5)} for c in "AB" for d in hot]
    rows += [{"date": None, "temp_max": "50.0"}, {"date": "2020-07-05", "temp_max": "50.0"}, rows[3]]
    rng.shuffle(rows)
    for k in range(3):
        raw_rows(spark, rows[k::3]).write.mode("append").parquet(f"{base}/landing")
        streams.start_heat_spell_stream(spark, f"{base}/landing", f"{base}/target", f"{base}/checkpoint").awaitTermination()
    expected = spells.heat_wave_spells(clean_observations(raw_rows(spark, rows)))
    assert sorted(map(tuple, streams.read_heat_spells(spark, f"{base}/target").collect())) == sorted(map(tuple, expected.collect()))
