"""Hand-computed results on the golden table and its edge cases."""

from __future__ import annotations

import pytest

from climetric.operators import quality, summaries, views
from climetric.operators.rollup import measure_rollup
from tests.helpers import golden_raw


@pytest.fixture(scope="module")
def clean(spark):
    return quality.clean_observations(golden_raw(spark)).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_city_avg_temp(clean):
    assert rows(summaries.city_avg_temp(clean)) == [("A", 2020, 10.9), ("A", 2022, 31.0), ("B", 2021, 15.0)]


def test_extremes_take_latest_date_of_a_tie(clean):
    assert rows(summaries.city_temp_extremes(clean)) == [
        ("A", 36.0, "2022-07-10", -12.0, "2020-12-20"), ("B", 20.0, "2021-04-01", 10.0, "2021-04-01")]


def test_monthly_precipitation(clean):
    assert rows(summaries.monthly_precipitation(clean)) == [
        ("A", 2020, 1, 0.0), ("A", 2020, 7, 100.1), ("A", 2020, 12, 1.2), ("A", 2022, 7, 10.0),
        ("B", 2021, 4, 0.0)]


def test_december_stays_in_its_year(clean):
    assert rows(summaries.seasonal_comparison(clean)) == [
        ("A", 2020, "冬", -8.5, 1.2), ("A", 2020, "夏", 30.2, 100.1), ("A", 2022, "夏", 31.0, 10.0),
        ("B", 2021, "春", 15.0, 0.0)]


def test_extreme_weather_thresholds_are_strict(clean):
    assert rows(summaries.extreme_weather(clean)) == [("A", 1.0, 0.5, 0.5), ("B", 0.0, 0.0, 0.0)]


def test_humidity_and_wind(clean):
    assert rows(summaries.city_humidity(clean)) == [("A", 2020, 55.0), ("A", 2022, 60.0), ("B", 2021, 55.0)]
    assert rows(summaries.wind_stats(clean)) == [("A", 2.9, 5.5, 0.0), ("B", 1.0, 1.0, 1.0)]


def test_overview(clean):
    r = measure_rollup(clean, ["city", "year"])
    o = views.overview(summaries.city_avg_temp_from(r), summaries.city_temp_extremes_from(r),
                       summaries.extreme_weather_from(r)).collect()
    assert len(o) == 1
    assert o[0]["latest_year"] == 2022 and o[0]["city_count"] == 2
    assert [tuple(x) for x in o[0]["latest_avg_temps"]] == [("A", 2022, 31.0)]


def test_overview_of_no_data(spark, clean):
    empty = clean.where("false")
    o = views.overview(summaries.city_avg_temp(empty), summaries.city_temp_extremes(empty),
                       summaries.extreme_weather(empty)).collect()
    assert len(o) == 1
    assert o[0]["latest_year"] == 2024 and o[0]["city_count"] == 0
    assert o[0]["latest_avg_temps"] == [] and o[0]["extremes"] == [] and o[0]["extreme_weather"] == []


def test_rollup_merge_equals_direct(clean):
    monthly = summaries.monthly_rollup(clean)
    assert rows(summaries.city_avg_temp_from(monthly)) == rows(summaries.city_avg_temp(clean))
    assert rows(summaries.city_temp_extremes_from(monthly)) == rows(summaries.city_temp_extremes(clean))
    assert rows(summaries.extreme_weather_from(monthly)) == rows(summaries.extreme_weather(clean))


def test_results_survive_repartitioning(clean):
    spread = clean.repartition(5)
    assert rows(summaries.city_avg_temp(spread)) == rows(summaries.city_avg_temp(clean))
    assert rows(summaries.wind_stats(spread)) == rows(summaries.wind_stats(clean))
