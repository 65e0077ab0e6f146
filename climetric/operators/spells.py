"""Runs of consecutive days and seasonal dates: heat waves, cold spells, dry spells, frost.

Rows are first reduced to one per city and day. A run is found with the
gaps-and-islands rule: among the qualifying days of a city ordered by date,
day number minus row number is constant exactly along a run of consecutive
calendar days. The window holds one row per qualifying calendar day of a city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetric.functions.numbers import from_tenths, tenths
from climetric.schemas import COLD_THRESHOLD, HEAT_THRESHOLD


def _runs(days: DataFrame, partition: list[str]) -> DataFrame:
    """Label runs of consecutive dates in ``days`` (one row per partition key and date)."""
    w = Window.partitionBy(*partition).orderBy("date")
    return days.withColumn("_run", F.unix_date("date") - F.row_number().over(w))


def _spells(daily_value: DataFrame, hot: Column, peak: Column, peak_name: str, min_days: int) -> DataFrame:
    runs = _runs(daily_value.where(hot), ["city"])
    spells = runs.groupBy("city", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"), peak.alias(peak_name))
    return spells.where(F.col("days") >= min_days).select("city", "start_date", "end_date", "days", peak_name)


def heat_runs(clean: DataFrame, threshold: float = HEAT_THRESHOLD) -> DataFrame:
    """Every maximal run of consecutive hot dates of a city, single days included."""
    return heat_wave_spells(clean, threshold, min_days=1)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Runs ``city, start_date, end_date, peak_temp`` that overlap or follow each other day by day, joined."""
    earlier = Window.partitionBy("city").orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("start_date") > F.date_add(F.max("end_date").over(earlier), 1), F.lit(True))
    number = F.count_if("_starts").over(Window.partitionBy("city").orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, 0))
    return (runs.withColumn("_starts", starts).withColumn("_run", number).groupBy("city", "_run")
            .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.max("peak_temp").alias("peak_temp"))
            .drop("_run"))


def heat_wave_spells(clean: DataFrame, threshold: float = HEAT_THRESHOLD, min_days: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_days`` consecutive dates whose highest temp_max exceeds the threshold."""
    daily = clean.where(F.col("date").isNotNull()).groupBy("city", "date").agg(F.max("temp_max").alias("v"))
    return _spells(daily, F.col("v") > threshold, F.max("v"), "peak_temp", min_days)


def cold_spells(clean: DataFrame, threshold: float = COLD_THRESHOLD, min_days: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_days`` consecutive dates whose lowest temp_min is below the threshold."""
    daily = clean.where(F.col("date").isNotNull()).groupBy("city", "date").agg(F.min("temp_min").alias("v"))
    return _spells(daily, F.col("v") < threshold, F.min("v"), "lowest_temp", min_days)


def longest_dry_spell(clean: DataFrame) -> DataFrame:
    """Per city and year: the longest run of dry dates (all rows 0 mm) and where the earliest such run starts.

    One window numbers dry and wet dates separately within each city and year, so runs of dry
    dates fall out of the same pass that finds years without any.
    """
    daily = clean.groupBy("city", "year", "date").agg((F.max("precipitation") == 0).alias("_dry"))
    # rows without a date form their own group with a null run and no length
    runs = _runs(daily, ["city", "year", "_dry"])
    per_run = runs.groupBy("city", "year", "_dry", "_run").agg(
        F.count("date").alias("_len"), F.min("date").alias("_start"))
    # longest dry run first, earliest start among equally long runs; years without one give null
    best = F.max(F.when(F.col("_dry"), F.struct("_len", (-F.unix_date("_start")).alias("_neg"))))
    per_year = per_run.groupBy("city", "year").agg(best.alias("_b"))
    return per_year.select(
        "city", "year",
        F.coalesce(F.col("_b._len"), F.lit(0)).cast("int").alias("dry_days"),
        F.date_from_unix_date(-F.col("_b._neg")).alias("start_date"),
    )


def frost_dates(clean: DataFrame, frost_below: float = 0.0) -> DataFrame:
    """Per city and year: last frost before July, first frost from July, and frost-free days between."""
    frost = F.col("temp_min") < frost_below
    spring = frost & (F.month("date") < 7)
    autumn = frost & (F.month("date") >= 7)
    agg = clean.groupBy("city", "year").agg(
        F.max(F.when(spring, F.col("date"))).alias("last_spring_frost"),
        F.min(F.when(autumn, F.col("date"))).alias("first_autumn_frost"),
    )
    return agg.withColumn(
        "frost_free_days", (F.datediff("first_autumn_frost", "last_spring_frost") - 1).cast("int"))


def growing_degree_days(daily: DataFrame, base: float = 10.0) -> DataFrame:
    """Per city and year: exact sum of max(temp_avg - base, 0) over one row per day, and the day count."""
    excess = F.greatest(tenths(F.col("temp_avg")) - int(round(base * 10)), F.lit(0))
    agg = daily.groupBy("city", "year").agg(F.sum(excess).alias("_g"), F.count(F.lit(1)).alias("_n"))
    return agg.select("city", "year", from_tenths("_g").alias("gdd"), F.col("_n").cast("int").alias("days"))
