"""Physical plans: no Python evaluation, filters pushed to the scan, one shuffle per simple result."""

from __future__ import annotations

import re

import pytest

from climetric.plans import jobs

SIMPLE = ["city_avg_temp", "city_temp_extremes", "monthly_precipitation", "city_humidity", "wind_stats",
          "annual_precipitation", "yearly_extreme_days", "keyed_mean", "diurnal_range_by_year",
          "rain_intensity_days", "extreme_days_by_month", "yearly_temp_records", "approx_temp_percentiles",
          "approx_distinct_days", "latest_daily_observations", "frost_dates", "city_month_rollup"]

SCANNING = SIMPLE + ["temp_trend", "precipitation_trend", "annual_extreme_trend", "seasonal_comparison",
                     "extreme_weather", "heat_wave_spells", "cold_spells", "longest_dry_spell",
                     "rolling_7day_mean_temperature", "missing_day_interpolation", "daily_hottest_city",
                     "duplicate_days_report", "weather_type_frequency", "hottest_cities_by_year",
                     "wettest_months_top3", "monthly_climatology", "daily_temperature_anomaly",
                     "refetch_revisions", "payload_quality_report", "catalog_coverage_report",
                     "rejections_by_elevation_band", "serve_overview", "growing_degree_days"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", SCANNING)
def test_no_python_in_plan(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert not re.search(r"EvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


@pytest.mark.parametrize("name", SIMPLE)
def test_one_shuffle(spark, folder, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


@pytest.mark.parametrize("name", ["city_avg_temp_lookup", "monthly_precipitation_lookup", "seasonal_lookup"])
def test_lookup_filter_reaches_the_scan(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "EqualTo(city," in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(jobs.city_avg_temp(spark, folder))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["city", "year", "temp_avg", "humidity", "precipitation", "pressure"])
