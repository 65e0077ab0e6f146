"""Hand-computed cases: rows without a year, and numbers and dates at the ends of their ranges."""

from __future__ import annotations

import pytest

from climetric.operators import summaries
from climetric.operators.quality import clean_observations
from tests.helpers import raw_rows

# made up: two years and a row whose year text is missing
YEARS = [{"date": "2020-07-01", "temp_max": "36.0", "precipitation": "10.0"},
         {"date": "2021-07-01", "temp_max": "30.0", "precipitation": "20.0"},
         {"date": "2021-07-02", "temp_max": "37.0", "precipitation": "0.0", "year": None}]


def test_a_missing_year_is_no_year(spark):
    clean = clean_observations(raw_rows(spark, YEARS))
    assert summaries.extreme_weather(clean).first()["avg_extreme_heat_days"] == 0.5
    normals = summaries.monthly_climatology(clean).first()
    assert (normals["years"], normals["avg_monthly_precipitation"]) == (2, 15.0)
    assert {r["normal_precipitation"] for r in summaries.monthly_precipitation_anomaly(clean).collect()} == {15.0}


def test_numbers_of_any_size_and_fineness(spark):
    rows = [{"precipitation": "1e30"}, {"temp_avg": "55.00000000001"}, {"precipitation": "-0.00000000001"}]
    assert [r["precipitation"] for r in clean_observations(raw_rows(spark, rows)).collect()] == [1e30]


def test_a_year_alone_is_no_date(spark):
    rows = raw_rows(spark, [{"date": "2020", "year": "2020", "month": "1"}])
    with pytest.raises(Exception, match="not a date"):
        clean_observations(rows).collect()


def test_far_dates_keep_their_values(spark):
    got = summaries.city_temp_extremes(clean_observations(raw_rows(spark, [{"date": "9999-12-31"}]))).first().asDict()
    assert (got["max_temp"], got["max_temp_date"]) == (15.0, "9999-12-31")
