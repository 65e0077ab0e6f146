"""How the jobs run: generated code that Java compiles, pieces of bounded size, and no large table sent whole to every executor."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from climetric.operators import daily, extremes, geography, history, models, quality
from climetric.plans import refresh
from climetric.session import job_dir
from climetric.streaming import jobs as streams
from tests.helpers import raw_rows


def _printed(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", [quality.clean_observations, quality.quarantine_invalid_rows])
def test_generated_methods_are_short_enough_to_be_compiled(spark, job):
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", _printed(job(raw_rows(spark, [{}])), "codegen"))]
    assert sizes and max(sizes) <= 8000  # Java interprets longer methods


def test_rows_are_validated_without_regular_expressions(spark):
    assert "RLIKE" not in _printed(raw_rows(spark, [{}]).where(quality.is_valid()), "simple")


def test_spell_stream_types_only_the_columns_it_needs(spark):
    base = job_dir(spark, "spell-columns")
    raw_rows(spark, [{"temp_max": "36.0", "lat": "unknown"}]).write.parquet(f"{base}/landing")  # deliberately no number
    streams.start_heat_spell_stream(spark, f"{base}/landing", f"{base}/target", f"{base}/checkpoint").awaitTermination()
    assert [r["days"] for r in streams.read_heat_spells(spark, f"{base}/target", min_days=1).collect()] == [1]


def _days(spark, cities=("A", "B"), days=40):
    """Made-up days with a temperature of their own each."""
    rows = [{"city": c, "date": f"2024-0{1 + i // 20}-{1 + i % 20:02d}", "temp_avg": f"{i + 5 * k}.0"} for k, c in enumerate(cities) for i in range(days)]
    return quality.clean_observations(raw_rows(spark, rows))


def test_lags_need_no_join(spark):
    lagged = models._lagged(daily.latest_daily_observations(_days(spark), ["temp_avg"]))
    assert "Join" not in _printed(lagged, "simple")
    got = {(r["city"], str(r["date"])): (r["_t1"], r["_t2"], r["_t3"]) for r in lagged.collect()}
    assert got["A", "2024-01-02"] == (0.0, 0.0, 0.0) and got["B", "2024-01-05"] == (8.0, 7.0, 6.0)
    assert ("A", "2024-02-01") not in got  # the day before is missing


def test_city_values_join_without_a_shuffle_of_the_rows(spark):
    rows = models._rain_frame(_days(spark))
    plan = _printed(models._with_priors(rows, models._city_priors(rows)), "simple")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_rows_are_dealt_before_they_are_sorted(spark):
    plan = _printed(daily.latest_daily_observations(_days(spark)), "simple")
    assert plan.count("Exchange") == 1 and plan.rindex("Sort [") < plan.index("Exchange")


def test_locally_unusual_days_shuffle_each_day_not_its_neighbours(spark):
    plan = _printed(extremes.local_extreme_days(history.current_measures(_days(spark), columns=3)), "simple")
    assert plan.count("Exchange") == 2 and "Join" not in plan and plan.index("Generate explode(transform") < plan.index("Exchange")


def test_fewer_measures_keep_their_values(spark):
    days = _days(spark).unionByName(_days(spark).withColumn("temp_max", F.col("temp_max") + 1))  # ties on loaded_at
    whole = history.current_measures(days).select("city", "date", "temp_avg", "temp_max", "temp_min")
    assert sorted(whole.collect()) == sorted(history.current_measures(days, columns=3).collect())


def test_neighbours_of_a_day_are_averaged(spark):
    catalog = spark.createDataFrame([("A", 30.0, 110.0), ("B", 30.1, 110.0), ("C", 30.2, 110.0)], "city STRING, lat DOUBLE, lon DOUBLE")
    clean = _days(spark, ("A", "B", "C")).where("NOT (city = 'C' AND date = '2024-02-03')")
    anomaly = {(r["city"], r["date"]): r["anomaly"] for r in daily.daily_temperature_anomaly(clean).collect()}
    got = geography.neighbour_consistency_check(clean, catalog).collect()
    assert len(got) == len(anomaly) == 119
    for r in got:
        others = [anomaly[c, r["date"]] for c in "ABC" if c != r["city"] and (c, r["date"]) in anomaly]
        assert r["neighbours"] == len(others) and abs(r["neighbour_anomaly"] - sum(others) / len(others)) < 1e-9
        assert r["anomaly"] == anomaly[r["city"], r["date"]]


def test_refresh_does_not_gather_a_year_in_one_task(spark, monkeypatch):
    written = []
    monkeypatch.setattr(refresh, "publish_years", lambda s, clean, location: written.append(clean) or [])
    clean = _days(spark)
    refresh.write_parts(spark, clean, location := f"{job_dir(spark, 'refresh-test')}/published", F.col("year"))
    refresh.refresh_published_results(spark, clean, F.col("city") == "B", location)
    assert "BroadcastHashJoin" in (plan := _printed(written[0].hint("merge"), "simple")) and "SortMergeJoin" not in plan
