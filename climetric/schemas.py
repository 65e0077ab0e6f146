"""Schemas, result keys and the fixed vocabularies of daily city weather.

Everything that describes the shape of the data lives here, once: the raw
observation text columns, the typed clean observation columns, the API
payload struct, and the unique key of every stored result.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of a raw or clean observation row (the raw CSV header).
OBSERVATION_COLUMNS = [
    "city", "date", "year", "month", "temp_avg", "temp_max", "temp_min",
    "humidity", "precipitation", "wind_speed", "wind_direction",
    "pressure", "weather", "lat", "lon",
]

# Raw observation rows: every CSV field is text, plus the landing time.
RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in OBSERVATION_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

_TYPES = {
    "city": T.StringType(), "date": T.DateType(), "year": T.IntegerType(),
    "month": T.IntegerType(), "wind_direction": T.StringType(), "weather": T.StringType(),
}

# Typed observation row, as the analyses read it.
CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.DoubleType())) for c in OBSERVATION_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

# The eight measured arrays of a daily-history API response, by response name.
PAYLOAD_DOUBLE_ARRAYS = [
    "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
    "precipitation_sum", "windspeed_10m_max", "relative_humidity_2m_mean",
    "surface_pressure_mean",
]
PAYLOAD_ARRAYS = PAYLOAD_DOUBLE_ARRAYS + ["weathercode"]

DAILY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in PAYLOAD_DOUBLE_ARRAYS]
    + [T.StructField("weathercode", T.ArrayType(T.IntegerType()))]
)

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("daily", DAILY_SCHEMA),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
])

# Normalized daily rows made from payloads: the observation columns plus their origin.
COLLECTED_COLUMNS = ["fetch_id", "day_index"] + OBSERVATION_COLUMNS

# The ten standard results and the unique key of each. Trend results hold one row per city.
RESULT_KEYS = {
    "city_avg_temp": ["city", "year"],
    "city_temp_extremes": ["city"],
    "monthly_precipitation": ["city", "year", "month"],
    "seasonal_comparison": ["city", "year", "season"],
    "extreme_weather": ["city"],
    "city_humidity": ["city", "year"],
    "wind_stats": ["city"],
    "temp_trend": ["city"],
    "precipitation_trend": ["city"],
    "annual_extreme_trend": ["city"],
}

# The seven flat results that are kept in result tables (trends are not stored).
STORED_RESULTS = [
    "city_avg_temp", "city_temp_extremes", "monthly_precipitation",
    "seasonal_comparison", "extreme_weather", "city_humidity", "wind_stats",
]

# Default inclusive validity bounds of the four checked measures; None means unbounded.
VALID_RANGES = {
    "temp_avg": (-50.0, 55.0),
    "humidity": (0.0, 100.0),
    "precipitation": (0.0, None),
    "pressure": (900.0, 1100.0),
}

# Default strict thresholds of an extreme day.
HEAT_THRESHOLD = 35.0       # temp_max above this is extreme heat
COLD_THRESHOLD = -10.0      # temp_min below this is extreme cold
HEAVY_RAIN_THRESHOLD = 50.0  # precipitation above this is heavy rain

# Day range requested for a city that has not been collected yet.
DEFAULT_START_DATE = "2020-01-01"
DEFAULT_END_DATE = "2025-12-31"

# Latest year reported by the overview when there is no data at all.
DEFAULT_LATEST_YEAR = 2024

# Schemas of the ten standard results, for reading saved result datasets back.
RESULT_SCHEMAS = {
    "city_avg_temp": "city STRING, year INT, avg_temp DOUBLE",
    "city_temp_extremes": "city STRING, max_temp DOUBLE, max_temp_date STRING, min_temp DOUBLE, min_temp_date STRING",
    "monthly_precipitation": "city STRING, year INT, month INT, precipitation DOUBLE",
    "seasonal_comparison": "city STRING, year INT, season STRING, avg_temp DOUBLE, total_precipitation DOUBLE",
    "extreme_weather": ("city STRING, avg_extreme_heat_days DOUBLE, avg_extreme_cold_days DOUBLE, "
                        "avg_heavy_rain_days DOUBLE"),
    "city_humidity": "city STRING, year INT, avg_humidity DOUBLE",
    "wind_stats": "city STRING, avg_wind_speed DOUBLE, max_wind_speed DOUBLE, min_wind_speed DOUBLE",
    "temp_trend": ("city STRING, trend ARRAY<STRUCT<year: INT, avg_temp: DOUBLE, temp_change: DOUBLE>>, "
                   "total_change DOUBLE, start_temp DOUBLE, end_temp DOUBLE"),
    "precipitation_trend": ("city STRING, trend ARRAY<STRUCT<year: INT, total_precipitation: DOUBLE, "
                            "precip_change: DOUBLE>>, total_change DOUBLE, start_precip DOUBLE, end_precip DOUBLE"),
    "annual_extreme_trend": ("city STRING, trend ARRAY<STRUCT<year: INT, extreme_heat_days: BIGINT, "
                             "extreme_cold_days: BIGINT, heavy_rain_days: BIGINT>>"),
}
