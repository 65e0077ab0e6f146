"""Daily-series, neighbour, sketch and model jobs checked against brute force or quality bars."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from climetric.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def latest_pd(spark, folder):
    return jobs.latest_daily_observations(spark, folder).toPandas()


@pytest.fixture(scope="module")
def clean_pd(spark, folder):
    return jobs.clean(spark, folder).toPandas()


def test_latest_keeps_the_last_load(clean_pd, latest_pd):
    c = clean_pd.dropna(subset=["date"])
    last = c.groupby(["city", "date"])["loaded_at"].max().reset_index()
    got = latest_pd[["city", "date", "loaded_at"]].dropna(subset=["date"])
    merged = last.merge(got, on=["city", "date"], suffixes=("", "_got"))
    assert len(merged) == len(last) == len(got)
    assert (merged["loaded_at"] == merged["loaded_at_got"]).all()


def test_latest_is_idempotent(spark, folder):
    from climetric.operators.daily import latest_daily_observations
    once = jobs.latest_daily_observations(spark, folder)
    twice = latest_daily_observations(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_rolling_mean_brute_force(spark, folder, latest_pd):
    got = jobs.rolling_7day_mean_temperature(spark, folder).toPandas()
    d = latest_pd.dropna(subset=["date"])[["city", "date", "temp_avg"]].copy()
    d["date"] = pd.to_datetime(d["date"])
    expected = []
    for city, g in d.groupby("city"):
        s = g.set_index("date")["temp_avg"].sort_index()
        for day in s.index:
            w = s[(s.index > day - pd.Timedelta(days=7)) & (s.index <= day)]
            expected.append((city, day, len(w), w.mean()))
    exp = pd.DataFrame(expected, columns=["city", "date", "n", "m"])
    got["date"] = pd.to_datetime(got["date"])
    m = exp.merge(got, on=["city", "date"])
    assert len(m) == len(exp) == len(got)
    assert (m["n"] == m["days_in_window"]).all()
    assert np.allclose(m["m"], m["mean_temp"], atol=1e-9)


def test_interpolation_brute_force(spark, folder, latest_pd):
    got = jobs.missing_day_interpolation(spark, folder).toPandas()
    d = latest_pd.dropna(subset=["date"])[["city", "date", "temp_avg"]].copy()
    d["date"] = pd.to_datetime(d["date"])
    got["date"] = pd.to_datetime(got["date"])
    total = 0
    for city, g in d.groupby("city"):
        s = g.set_index("date")["temp_avg"].sort_index()
        full = s.reindex(pd.date_range(s.index.min(), s.index.max(), freq="D"))
        filled = full.interpolate(method="time")
        mine = got[got["city"] == city].set_index("date").sort_index()
        assert len(mine) == len(full)
        assert np.allclose(mine["temp_avg"].to_numpy(), filled.to_numpy(), atol=1e-9)
        assert (mine["filled"].to_numpy() == full.isna().to_numpy()).all()
        total += len(full)
    assert total == len(got)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_similar_cities_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    clim = jobs.monthly_climatology(spark, folder).toPandas()
    clim = clim[clim["month"].between(1, 12)]
    prof = clim.pivot(index="city", columns="month", values="avg_temp").dropna()
    assert prof.shape[1] == 12
    got = jobs.similar_climate_cities(spark, folder).toPandas()
    cities = sorted(prof.index)
    expected = []
    for a in cities:
        dists = sorted((float(np.sqrt(((prof.loc[a] - prof.loc[b]) ** 2).sum())), b) for b in cities if b != a)
        for rank, (dist, b) in enumerate(dists[:3], start=1):
            expected.append((a, rank, b, dist))
    got_rows = sorted((r.city, r.rank, r.other_city, r.distance) for r in got.itertuples())
    assert [x[:3] for x in got_rows] == [x[:3] for x in sorted(expected)]
    assert np.allclose([x[3] for x in got_rows], [x[3] for x in sorted(expected)], atol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cluster_laws(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = jobs.climate_zone_clusters(spark, folder).toPandas()
    clim = jobs.monthly_climatology(spark, folder).toPandas()
    clim = clim[clim["month"].between(1, 12)]
    prof = clim.pivot(index="city", columns="month", values="avg_temp").dropna()
    assert set(got["city"]) == set(prof.index)
    assert got["cluster"].nunique() <= 6
    centroids = {c: np.array(v) for c, v in zip(got["cluster"], got["centroid"])}
    for c, members in got.groupby("cluster"):
        assert np.allclose(prof.loc[members["city"]].mean().to_numpy(), centroids[c], atol=1e-6)
    for row in got.itertuples():
        own = np.linalg.norm(prof.loc[row.city].to_numpy() - centroids[row.cluster])
        assert all(own <= np.linalg.norm(prof.loc[row.city].to_numpy() - v) + 1e-6 for v in centroids.values())


def test_percentiles_within_rank_error(spark, folder, clean_pd):
    got = jobs.approx_temp_percentiles(spark, folder).toPandas().set_index("city")
    for city, g in clean_pd.groupby("city"):
        vals = np.sort(g["temp_avg"].to_numpy())
        n = len(vals)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got.loc[city, col]
            positions = np.nonzero(vals == v)[0] + 1
            assert len(positions) and np.min(np.abs(positions - q * n)) <= 0.01 * n + 1
        assert got.loc[city, "p10"] <= got.loc[city, "p50"] <= got.loc[city, "p90"]


def test_distinct_days_within_five_percent(spark, folder, clean_pd):
    got = jobs.approx_distinct_days(spark, folder).toPandas()
    exact = clean_pd.groupby(["city", "year"], dropna=False)["date"].nunique().reset_index()
    m = exact.merge(got, on=["city", "year"])
    assert len(m) == len(got)
    assert (np.abs(m["distinct_days_estimate"] - m["date"]) <= 0.05 * m["date"] + 0.5).all()


def test_rain_classifier_beats_city_majority(spark, folder, clean_pd):
    got = jobs.rain_day_classifier(spark, folder).toPandas()
    c = clean_pd.dropna(subset=["date"]).copy()
    c["y"] = pd.to_datetime(c["date"]).dt.year
    target = c[c["y"] == 2025]
    assert len(got) == len(target)
    train = c[c["y"] <= 2024]
    majority = (train.assign(rain=train["precipitation"] > 0).groupby("city")["rain"].mean() >= 0.5)
    overall = (train["precipitation"] > 0).mean() >= 0.5
    base = target["city"].map(majority).fillna(overall).astype(bool)
    base_acc = (base.to_numpy() == (target["precipitation"] > 0).to_numpy()).mean()
    truth = clean_pd.assign(rain=clean_pd["precipitation"] > 0)[["city", "date", "loaded_at", "rain"]]
    m = got.merge(truth.drop_duplicates(), on=["city", "date", "loaded_at"])
    assert m["rain_probability"].between(0, 1).all()
    assert (m["rain_predicted"] == m["rain"]).mean() >= base_acc - 1e-9


def test_forecast_beats_persistence(spark, folder):
    got = jobs.next_day_temperature_forecast(spark, folder).toPandas()
    latest = jobs.latest_daily_observations(spark, folder).toPandas().dropna(subset=["date"])
    prev = latest[["city", "date", "temp_avg"]].copy()
    prev["date"] = pd.to_datetime(prev["date"]) + pd.Timedelta(days=1)
    got["date"] = pd.to_datetime(got["date"])
    m = got.merge(prev, on=["city", "date"])
    assert len(m) == len(got) > 0
    mae = np.abs(m["predicted_temp"] - m["actual_temp"]).mean()
    persistence = np.abs(m["temp_avg"] - m["actual_temp"]).mean()
    assert mae <= persistence + 1e-9


def test_growing_degree_days_from_latest(spark, folder, latest_pd):
    got = jobs.growing_degree_days(spark, folder).toPandas()
    exp = latest_pd.assign(g=np.maximum(np.rint(latest_pd["temp_avg"] * 10) - 100, 0)) \
        .groupby(["city", "year"], dropna=False).agg(g=("g", "sum"), n=("g", "size")).reset_index()
    m = exp.merge(got, on=["city", "year"])
    assert len(m) == len(got)
    assert np.allclose(m["g"] / 10, m["gdd"]) and (m["n"] == m["days"]).all()


def test_narrow_latest_pick_agrees_with_full(spark, data_dir):
    from climetric.operators.daily import latest_daily_observations

    for scale in ("sf0.01", "odd"):
        clean = jobs.clean(spark, f"{data_dir}/{scale}")
        full = latest_daily_observations(clean).select("city", "date", "loaded_at", "temp_avg", "year")
        narrow = latest_daily_observations(clean, ["temp_avg", "year"]).select(
            "city", "date", "loaded_at", "temp_avg", "year")
        assert full.exceptAll(narrow).count() == 0 and narrow.exceptAll(full).count() == 0
