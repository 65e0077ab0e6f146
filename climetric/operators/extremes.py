"""Extreme-value statistics: how much rain a city must expect on its worst day in many years."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649


def rainfall_return_levels(clean: DataFrame, periods: tuple[int, ...] = (10, 50, 100), min_years: int = 5) -> DataFrame:
    """Per city: a Gumbel distribution fitted to its yearly precipitation maxima, and the level reached once in each period.

    The fit is by L-moments, from the ranks of the maxima. Years are those of the dates, partial ones
    included. Cities with fewer than ``min_years`` years have no fit.
    """
    maxima = (clean.where(F.col("date").isNotNull()).groupBy("city", F.year("date").alias("_year"))
              .agg(F.max("precipitation").alias("x")))
    ranked = maxima.withColumn("i", F.row_number().over(Window.partitionBy("city").orderBy("x")))
    n = F.col("years")
    fit = ranked.groupBy("city").agg(F.count("x").cast("int").alias("years"), F.avg("x").alias("b0"), F.sum((F.col("i") - 1) * F.col("x")).alias("b1"))
    fit = fit.withColumn("scale", F.when(n >= min_years, (2 * F.col("b1") / (n * (n - 1)) - F.col("b0")) / math.log(2)))
    fit = fit.withColumn("location", F.col("b0") - EULER_GAMMA * F.col("scale"))
    return fit.select("city", "years", "location", "scale",
                      *[(F.col("location") - F.col("scale") * math.log(-math.log(1 - 1 / t))).alias(f"level_{t}") for t in periods])


def local_extreme_days(days: DataFrame, around: int = 2) -> DataFrame:
    """Per city and year: days and nights beyond the 90th or below the 10th percentile for the city and time of year.

    ``days`` has one row per city and date. A date is compared with all dates of its city, of any year,
    within ``around`` days of its month and day. A percentile is the smallest value that enough of
    them don't exceed; values equal to it don't count, nor do nulls.
    """
    season = lambda date: F.month(date) * 100 + F.day(date)
    near = F.explode(F.transform(F.lit(list(range(-around, around + 1))), lambda k: F.struct(
        season(F.date_add("date", k)).alias("season"), (k == 0).alias("own")))).alias("_near")
    # dealt by city once, a row for each day; all that follows stays within a city
    spread = days.select("city", F.col("date"), "temp_max", "temp_min").repartition("city").select(
        "city", F.year("date").alias("year"), "temp_max", "temp_min", near)

    def percentile(column: str, tenth: int):
        """From the sorted values of a few days of each year, a list as short as the record is long."""
        values = F.sort_array(F.collect_list(column))
        return F.get(values, F.floor((F.count(column) * tenth + 9) / 10).cast("int") - 1).alias(f"_{column}_{tenth}")

    own = F.collect_list(F.when(F.col("_near.own"), F.struct("year", "temp_max", "temp_min"))).alias("_own")
    judged = (spread.groupBy("city", "_near.season").agg(own, *[percentile(c, tenth) for c in ("temp_max", "temp_min") for tenth in (1, 9)])
              .select("city", F.explode("_own").alias("_day"), "_temp_max_1", "_temp_max_9", "_temp_min_1", "_temp_min_9"))
    return judged.groupBy("city", F.col("_day.year").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("_day.temp_max") > F.col("_temp_max_9")).alias("warm_days"),
        F.count_if(F.col("_day.temp_max") < F.col("_temp_max_1")).alias("cold_days"),
        F.count_if(F.col("_day.temp_min") > F.col("_temp_min_9")).alias("warm_nights"),
        F.count_if(F.col("_day.temp_min") < F.col("_temp_min_1")).alias("cold_nights"))
