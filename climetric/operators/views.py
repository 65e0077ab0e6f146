"""Read views over computed results: lists, lookups, the latest year, rankings and the overview.

Lookups are plain filters on the city (and year) key; because results are
grouped by those keys, Spark pushes the filter through the aggregation down to
the observation scan, so a lookup reads only that city's row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetric.schemas import DEFAULT_LATEST_YEAR, RESULT_KEYS


def ordered_result(result: DataFrame, name: str) -> DataFrame:
    """A standard result sorted ascending by its key (strings by code point), as it is served."""
    return result.orderBy(*RESULT_KEYS[name])


def dataset_preview(published: DataFrame, n: int = 4) -> DataFrame:
    """The first ``n`` rows of published observations by city and date."""
    return published.orderBy("city", "date").limit(n)


def city_list(city_avg_temp: DataFrame) -> DataFrame:
    """Distinct cities of the yearly mean temperatures, in code point order."""
    return city_avg_temp.select("city").distinct().orderBy("city")


def year_list(city_avg_temp: DataFrame) -> DataFrame:
    """Distinct years of the yearly mean temperatures, ascending."""
    return city_avg_temp.select("year").distinct().orderBy("year")


def by_city(result: DataFrame, city: str) -> DataFrame:
    """Rows of a result for exactly this city text (no trimming)."""
    return result.where(F.col("city") == F.lit(city))


def by_city_year(result: DataFrame, city: str, year: int) -> DataFrame:
    """Rows of a result for exactly this city text and year."""
    return result.where((F.col("city") == F.lit(city)) & (F.col("year") == F.lit(year)))


def latest_year_temps(city_avg_temp: DataFrame) -> DataFrame:
    """Yearly mean temperatures of the latest year present; cities without that year are absent.

    The latest year is a one-row aggregate, joined as a broadcast.
    """
    latest = city_avg_temp.agg(F.max("year").alias("year"))
    return city_avg_temp.join(F.broadcast(latest), "year", "left_semi").select("city", "year", "avg_temp")


def hottest_cities_by_year(city_avg_temp: DataFrame, top: int = 10) -> DataFrame:
    """Cities with rank <= top per year, rank = 1 + cities with a strictly higher mean.

    Rows without a year are left out. Ranks are computed over the distinct values of a year (one-decimal temperatures,
    so about a thousand at most), not over all its cities, and joined back.
    """
    dated = city_avg_temp.where(F.col("year").isNotNull())
    values = dated.groupBy("year", "avg_temp").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("year").orderBy(F.desc("avg_temp")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("rank", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int")) \
        .where(F.col("rank") <= top)
    return dated.join(ranked.select("year", "avg_temp", "rank"), ["year", "avg_temp"]) \
        .select("year", "rank", "city", "avg_temp")


def wettest_months_top3(monthly_precipitation: DataFrame, top: int = 3) -> DataFrame:
    """Each city's wettest (year, month) rows with rank <= top; ties share a rank.

    The window holds one city's months (twelve per year).
    """
    w = Window.partitionBy("city").orderBy(F.desc("precipitation"))
    return monthly_precipitation.withColumn("rank", F.rank().over(w).cast("int")) \
        .where(F.col("rank") <= top).select("city", "rank", "year", "month", "precipitation")


def overview(city_avg_temp: DataFrame, city_temp_extremes: DataFrame, extreme_weather: DataFrame,
             default_year: int = DEFAULT_LATEST_YEAR) -> DataFrame:
    """One record: latest year, city count, latest-year means, extremes and extreme-day means.

    The record embeds one element per city in each array, so its size grows with the
    number of cities, not with the number of observations.
    """
    stats = city_avg_temp.agg(
        F.coalesce(F.max("year"), F.lit(default_year)).cast("int").alias("latest_year"),
        F.count_distinct("city").alias("city_count"),
    )
    latest = latest_year_temps(city_avg_temp).agg(
        F.sort_array(F.collect_list(F.struct("city", "year", "avg_temp"))).alias("latest_avg_temps"))
    ext = city_temp_extremes.agg(F.sort_array(F.collect_list(F.struct(
        "city", "max_temp", "max_temp_date", "min_temp", "min_temp_date"))).alias("extremes"))
    ew = extreme_weather.agg(F.sort_array(F.collect_list(F.struct(
        "city", "avg_extreme_heat_days", "avg_extreme_cold_days", "avg_heavy_rain_days"))).alias("extreme_weather"))
    # each part is a single-row global aggregate, attached as a scalar subquery
    return stats.select("latest_year", "city_count", latest.scalar().alias("latest_avg_temps"),
                        ext.scalar().alias("extremes"), ew.scalar().alias("extreme_weather"))
