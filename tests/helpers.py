"""Small hand-built inputs for golden-case tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from climetric.schemas import OBSERVATION_COLUMNS, RAW_SCHEMA

LOADED = dt.datetime(2026, 1, 15, 12, 0, tzinfo=dt.timezone.utc)


def raw_rows(spark: SparkSession, rows: list[dict], loaded_at: dt.datetime = LOADED) -> DataFrame:
    """Made-up raw observation rows from partial dicts; missing text fields get plausible valid values."""
    defaults = {
        "city": "A", "date": "2020-01-01", "temp_avg": "10.0", "temp_max": "15.0", "temp_min": "5.0",
        "humidity": "50.0", "precipitation": "0.0", "wind_speed": "2.0", "wind_direction": "北",
        "pressure": "1000.0", "weather": "晴", "lat": "31.07", "lon": "117.52",
    }
    out = []
    for r in rows:
        full = dict(defaults, **r)
        if "year" not in r and full["date"]:
            full["year"] = str(int(full["date"][:4]))
        if "month" not in r and full["date"]:
            full["month"] = str(int(full["date"][5:7]))
        out.append(tuple(full.get(c) for c in OBSERVATION_COLUMNS) + (r.get("loaded_at", loaded_at),))
    return spark.createDataFrame(out, RAW_SCHEMA)


# Made-up golden clean rows: exact thresholds, a tied maximum, a rounding tie, December, a gap year
# and a city with a single row.
GOLDEN = [
    ("A", "2020-01-15", "-8.0", "-2.0", "-10.0", "40.0", "0.0", "2.0"),
    ("A", "2020-07-01", "30.0", "35.0", "25.0", "70.0", "50.0", "3.0"),
    ("A", "2020-07-02", "30.5", "36.0", "26.0", "80.0", "50.1", "4.0"),
    ("A", "2020-12-20", "-9.0", "-3.0", "-12.0", "30.0", "1.2", "0.0"),
    ("A", "2022-07-10", "31.0", "36.0", "24.0", "60.0", "10.0", "5.5"),
    ("B", "2021-04-01", "15.0", "20.0", "10.0", "55.0", "0.0", "1.0"),
]


def golden_raw(spark: SparkSession) -> DataFrame:
    keys = ["city", "date", "temp_avg", "temp_max", "temp_min", "humidity", "precipitation", "wind_speed"]
    return raw_rows(spark, [dict(zip(keys, g)) for g in GOLDEN])
