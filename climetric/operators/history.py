"""Versions of each city day's measurements over time, and one record per day from several sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetric.operators.daily import MEASURE_VERSION_COLUMNS
from climetric.operators.quality import typed_in_range


def observation_history(clean: DataFrame) -> DataFrame:
    """One row per city, date and version of its eight measurements, with the span of time it was current.

    Rows are ordered by loaded_at; of several loaded at once the greatest counts, null lowest. A version
    lasts until a later load differs from it, so repeated rows change nothing. Rows without a date are
    left out.
    """
    loads = (clean.where(F.col("date").isNotNull()).groupBy("city", "date", "loaded_at")
             .agg(F.max(F.struct(*MEASURE_VERSION_COLUMNS)).alias("_now")))
    day = Window.partitionBy("city", "date").orderBy("loaded_at")
    before = F.lag("_now").over(day)
    starts = loads.withColumn("_starts", before.isNull() | ~F.col("_now").eqNullSafe(before)).where("_starts")
    return starts.select("city", "date", F.row_number().over(day).alias("version"), F.col("loaded_at").alias("valid_from"),
                         F.lead("loaded_at").over(day).alias("valid_to"), "_now.*")


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of every city day that was current at ``moment``; days not loaded by then are absent."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def reconcile_observations(clean: DataFrame, collected: DataFrame, payloads: DataFrame) -> DataFrame:
    """One record per city and date: the latest of stored observations and usable API values.

    API values must lie within the bounds of validation and count as loaded when their response was
    fetched. At equal times stored rows come first, then the greatest measurements, null lowest.
    """
    columns = ["city", "date", *MEASURE_VERSION_COLUMNS, "loaded_at"]
    fetched = payloads.select("fetch_id", F.col("fetched_at").alias("loaded_at"))
    api = collected.where(typed_in_range()).join(fetched, "fetch_id").select(*columns, F.lit("api").alias("source"))
    every = clean.select(*columns, F.lit("raw").alias("source")).unionByName(api).where(F.col("date").isNotNull())
    best = F.max(F.struct("loaded_at", "source", *MEASURE_VERSION_COLUMNS)).alias("_best")  # "raw" sorts above "api"
    return every.groupBy("city", "date").agg(best).select(
        "city", "date", *[f"_best.{c}" for c in MEASURE_VERSION_COLUMNS], "_best.loaded_at", "_best.source")


def current_measures(clean: DataFrame, columns: int = len(MEASURE_VERSION_COLUMNS)) -> DataFrame:
    """The last version of every city day: what ``observation_history`` shows as still current.

    Of the measurements only the first ``columns`` are carried and returned; their values are the same.
    """
    kept = MEASURE_VERSION_COLUMNS[:columns]
    last = F.max(F.struct("loaded_at", *kept)).alias("_now")
    return (clean.where(F.col("date").isNotNull()).groupBy("city", "date").agg(last)
            .select("city", "date", *[f"_now.{c}" for c in kept]))
