"""Readers for the landed tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetric.schemas import CATALOG_SCHEMA, OBSERVATION_COLUMNS, PAYLOAD_SCHEMA, RAW_SCHEMA


def read_raw_observations(spark: SparkSession, path: str) -> DataFrame:
    """Raw observation lines: fifteen text fields and the landing time."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_city_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog of cities that may be collected."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def read_api_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed daily-history API responses."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw observation CSV read by header name with every value as text.

    Fields are taken by name, so column order in the file does not matter, and a field the file
    lacks is null; a missing file reads as no rows, which is how a first incremental load starts.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    try:
        df = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    except Exception as exc:
        # The path is resolved when the reader is created; only a missing file is tolerated.
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        df = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in OBSERVATION_COLUMNS]))
    fields = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in OBSERVATION_COLUMNS]
    return df.select(*fields, F.lit(None).cast("timestamp").alias("loaded_at"))


# Default catalog: ten Chinese cities with their coordinates (degrees). Elevation is not recorded.
DEFAULT_CITIES = [
    ("北京", 39.90, 116.40),
    ("上海", 31.23, 121.47),
    ("广州", 23.13, 113.26),
    ("成都", 30.57, 104.07),
    ("武汉", 30.59, 114.31),
    ("太原", 37.87, 112.55),
    ("哈尔滨", 45.75, 126.65),
    ("昆明", 25.04, 102.68),
    ("拉萨", 29.65, 91.17),
    ("乌鲁木齐", 43.83, 87.60),
]


def default_city_catalog(spark: SparkSession, timezone: str = "Asia/Shanghai") -> DataFrame:
    """The default ten-city catalog, for collection runs that are given no catalog table."""
    rows = [(c, lat, lon, None, timezone) for c, lat, lon in DEFAULT_CITIES]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def read_payload_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed API responses stored as JSON documents under ``city=<name>`` folders.

    Each document holds the response (``daily`` and its parallel arrays); the city comes
    from the folder name, as the response itself does not carry it. Fields missing from a
    document read as null.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    doc = T.StructType([f for f in PAYLOAD_SCHEMA.fields if f.name != "city"] + [T.StructField("city", T.StringType())])
    df = spark.read.schema(doc).option("multiLine", True).option("encoding", "UTF-8").json(path)
    if "http_status" in df.columns:
        df = df.withColumn("http_status", F.coalesce("http_status", F.lit(200)))
    return df.select(*[f.name for f in PAYLOAD_SCHEMA.fields])


def tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three weather tables of a folder holding ``<name>.parquet`` files."""
    return {
        "raw_observations": read_raw_observations(spark, f"{folder}/raw_observations.parquet"),
        "city_catalog": read_city_catalog(spark, f"{folder}/city_catalog.parquet"),
        "api_payloads": read_api_payloads(spark, f"{folder}/api_payloads.parquet"),
    }
