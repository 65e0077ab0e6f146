"""Lasting tables made of parts: replace or add some parts, such as years, and leave the files of all others untouched.

A commit writes its parts to a new folder and then appends one line for each to the table's log.
Readers take the latest logged folder of every part. So a write that stops halfway is never seen,
and running it again gives the same table. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.session import run_id

LOG = "part STRING, path STRING, committed STRING"
NONE = "none"  # the part of rows whose part is null


def write_parts(spark: SparkSession, df: DataFrame, location: str, part: Column) -> list[str]:
    """Make ``df`` the content of its parts of the table at ``location``; returns the parts written.

    ``part`` names a row's part and should have few different values, without special characters.
    """
    committed = run_id()
    folder = f"{location}/data/{committed}"
    df.withColumn("_part", F.coalesce(part.cast("string"), F.lit(NONE))).write.partitionBy("_part").parquet(folder)
    try:
        written = [str(r[0]) for r in spark.read.parquet(folder).select(F.col("_part").cast("string")).distinct().collect()]
    except Exception as exc:  # no rows, so no part to infer columns from
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc) and "UNRESOLVED_COLUMN" not in str(exc):
            raise
        written = []
    record_parts(spark, location, {p: f"{folder}/_part={p}" for p in written}, committed)
    return sorted(written)


def record_parts(spark: SparkSession, location: str, paths: dict[str, str], committed: str | None = None) -> None:
    """Commit folders as the current content of their parts; they may lie anywhere."""
    committed = committed or run_id()
    rows = [(p, path, committed) for p, path in paths.items()]
    if rows:
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{location}/log")


def part_paths(spark: SparkSession, location: str) -> dict[str, str]:
    """The current folder of every part; none for a table that does not exist yet."""
    try:
        log = spark.read.schema(LOG).parquet(f"{location}/log")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return {}
        raise
    return {r["part"]: r["path"] for r in log.groupBy("part").agg(F.max_by("path", "committed").alias("path")).collect()}


def read_parts(spark: SparkSession, location: str, schema: str, parts: list[str] | None = None) -> DataFrame:
    """The table's rows, or those of some parts; parts that do not exist have none."""
    paths = [path for part, path in sorted(part_paths(spark, location).items()) if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
