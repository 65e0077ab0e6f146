"""Validation bounds, junk text, header lines and strict typing of kept rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from climetric.functions.numbers import decimal_in_range, decimal_number
from climetric.operators import quality
from tests.helpers import raw_rows


# made-up raw values, many of them deliberately invalid text
@pytest.mark.parametrize("column,text,kept", [
    ("temp_avg", "-50.0", True), ("temp_avg", "55.0", True), ("temp_avg", "55.1", False),
    ("temp_avg", "60.2", False), ("humidity", "0.0", True), ("humidity", "100.0", True),
    ("humidity", "100.1", False), ("precipitation", "0.0", True), ("precipitation", "-0.1", False),
    ("precipitation", "inf", False), ("pressure", "900.0", True), ("pressure", "1100.0", True),
    ("pressure", "899.9", False), ("temp_avg", "", False), ("temp_avg", " ", False),
    ("temp_avg", None, False), ("temp_avg", "abc", False), ("temp_avg", "nan", False),
    ("temp_avg", "NaN", False), ("temp_avg", "-inf", False), ("temp_avg", "N/A", False),
    ("temp_avg", "--", False), ("temp_avg", "1,2", False), ("temp_avg", " 12.5", True),
    ("temp_avg", "21.0 ", True), ("temp_avg", "-0.0", True), ("humidity", None, False),
    ("pressure", "", False),
])
def test_bounds_and_junk(spark, column, text, kept):
    raw = raw_rows(spark, [{column: text}])
    assert quality.clean_observations(raw).count() == (1 if kept else 0)
    assert quality.quarantine_invalid_rows(raw).count() == (0 if kept else 1)


def test_unchecked_outlier_is_kept(spark):
    raw = raw_rows(spark, [{"temp_max": "999.0"}])
    assert quality.clean_observations(raw).first()["temp_max"] == 999.0


def test_reasons(spark):
    header = {c: c for c in ["city", "date", "year", "month", "temp_avg", "temp_max", "temp_min", "humidity",
                              "precipitation", "wind_speed", "wind_direction", "pressure", "weather", "lat",
                              "lon"]}
    raw = raw_rows(spark, [header, {"temp_avg": ""}, {"humidity": "abc"}, {"precipitation": "-1.0"},
                           {"pressure": "899.9", "temp_avg": "70.0"}])
    reasons = sorted(r["reason"] for r in quality.quarantine_invalid_rows(raw).collect())
    assert reasons == sorted(["header", "temp_avg:missing", "humidity:not_a_number",
                              "precipitation:out_of_range", "temp_avg:out_of_range"])


def test_number_text(spark):
    """Made-up texts, many deliberately invalid: only plain and exponent notation with white space around is a number."""
    good = {"1": 1.0, "-1.5": -1.5, "+.5": 0.5, "7.": 7.0, "1e2": 100.0, "1E-2": 0.01, " \t12.5\r\n": 12.5, "\x0b3\x0c": 3.0}
    bad = ["", " ", "-", "--", ".", "e5", "1e", "1-2", "1 2", "1,2", "1d", "1F", "0x1p3", "0x10", "nan", "NaN", "inf", "Infinity", "1e999",
           "-1e999", "\x001", "1\x1f", "1\u0085", "\u00a01", "\uff11", "\u0661", "abc", None]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t STRING")
    got = {r["t"]: (r["v"], r["ok"]) for r in rows.select(
        "t", decimal_number("t").alias("v"), F.coalesce(decimal_in_range("t", None, None), F.lit(False)).alias("ok")).collect()}
    assert got == {t: (v, True) for t, v in good.items()} | {t: (None, False) for t in bad}


def test_report_adds_up(spark):
    raw = raw_rows(spark, [{}, {}, {"temp_avg": "x"}])
    r = quality.cleaning_report(raw).first()
    assert (r["total_rows"], r["removed_rows"], r["kept_rows"]) == (3, 1, 2)


def test_repeated_rows_are_all_kept(spark):
    assert quality.clean_observations(raw_rows(spark, [{}, {}])).count() == 2


def test_bad_number_in_kept_row_fails(spark):
    raw = raw_rows(spark, [{"temp_max": "abc"}])
    with pytest.raises(Exception, match="temp_max is not a number"):
        quality.clean_observations(raw).collect()


def test_null_in_kept_row_stays_null(spark):
    raw = raw_rows(spark, [{"temp_max": None, "date": None, "year": None, "month": None}])
    r = quality.clean_observations(raw).first()
    assert r["temp_max"] is None and r["date"] is None


def test_clean_is_idempotent(spark):
    raw = raw_rows(spark, [{}, {"humidity": "120.0"}])
    once = quality.clean_observations(raw)
    back = once.select(*[once[c].cast("string").alias(c) if c != "loaded_at" else once[c] for c in once.columns])
    assert quality.clean_observations(back).count() == once.count() == 1
