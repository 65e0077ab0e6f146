"""Catch up on waiting collection runs: one lasting raw table, extended run by run.

A run is the payloads fetched on one UTC date. The table is made of parts (see ``sources.parts``): the
raw file it started from, which stays where it is, and what the runs added. All waiting runs are worked
through by one plan: a city belongs to the first run that has rows for it. Their rows and report are
committed together, so a stopped catch-up leaves the table as it was, and the next goes on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.operators.ingest import as_raw_text, collect_daily_observations, pending_cities
from climetric.schemas import RAW_SCHEMA
from climetric.session import run_id
from climetric.sources.parts import part_paths, record_parts

REPORT = "city STRING, run_date DATE, payloads BIGINT, rows_added BIGINT, first_date DATE, last_date DATE"


def utc_date(time: Column) -> Column:
    """The UTC date of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _added(spark: SparkSession, location: str) -> list[str]:
    return sorted({path for part, path in part_paths(spark, location).items() if part != "start"})


def read_raw_table(spark: SparkSession, location: str) -> DataFrame:
    """All rows of the lasting raw table."""
    start = part_paths(spark, location)["start"]
    return spark.read.schema(RAW_SCHEMA).parquet(start, *[f"{path}/rows" for path in _added(spark, location)])


def read_collection_report(spark: SparkSession, location: str) -> DataFrame:
    """One row per city that a run added."""
    folders = [f"{path}/report" for path in _added(spark, location)]
    return spark.read.schema(REPORT).parquet(*folders) if folders else spark.createDataFrame([], REPORT)


def catch_up_collection_runs(spark: SparkSession, raw_path: str, payloads: DataFrame, catalog: DataFrame, location: str,
                             most_runs: int | None = None) -> DataFrame:
    """Work through the runs not yet in the table at ``location``, in date order; returns the report of all runs.

    A run adds rows for catalog cities that the table does not name when it starts; several payloads of a
    city in that run all count. ``raw_path`` is where a new table starts from; it is only read. With
    ``most_runs`` the catch-up stops after that many runs, and the next call goes on.
    """
    done = part_paths(spark, location)
    if not done:
        record_parts(spark, location, {"start": raw_path})
    fetched = payloads.withColumn("run_date", utc_date(F.col("fetched_at")))
    days = [r[0] for r in fetched.select("run_date").distinct().orderBy("run_date").collect()]
    days = [d for d in days if d.isoformat() not in done][:most_runs]
    if not days:
        return read_collection_report(spark, location)
    folder = f"{location}/runs/{run_id()}"
    waiting = pending_cities(catalog, read_raw_table(spark, location)).select("city")
    waiting.write.parquet(f"{folder}/waiting")
    waiting = spark.read.schema("city STRING").parquet(f"{folder}/waiting")
    due = fetched.where(F.col("run_date").isin(days)).join(waiting, "city", "left_semi")
    rows = collect_daily_observations(due, catalog).join(due.select("fetch_id", "run_date", F.col("fetched_at").alias("loaded_at")), "fetch_id")
    first = rows.groupBy("city").agg(F.min("run_date").alias("run_date"))
    added = rows.join(first, ["city", "run_date"])
    added.write.parquet(f"{folder}/days")
    added = spark.read.schema(added.schema).parquet(f"{folder}/days")
    as_raw_text(added, F.col("loaded_at")).write.parquet(f"{folder}/rows")
    added.groupBy("city", "run_date").agg(F.count_distinct("fetch_id").alias("payloads"), F.count(F.lit(1)).alias("rows_added"),
                                          F.min("date").alias("first_date"), F.max("date").alias("last_date")) \
        .write.parquet(f"{folder}/report")
    record_parts(spark, location, {day.isoformat(): folder for day in days})
    return read_collection_report(spark, location)
