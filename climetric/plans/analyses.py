"""Run all ten standard climate analyses over one shared monthly rollup.

The clean rows are read once and aggregated once to city, year and month; the
rollup (about thirty times smaller than the daily rows) is persisted and every
result is merged from it. All ten are saved by one write job as named JSON
datasets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from climetric.operators import summaries, trends
from climetric.sources.files import first_readable, read_clean_csv, result_row_counts, write_results_json

# Result name -> function finishing it from the monthly rollup, in the order they are saved.
ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "city_avg_temp": summaries.city_avg_temp_from,
    "city_temp_extremes": summaries.city_temp_extremes_from,
    "monthly_precipitation": summaries.monthly_precipitation_from,
    "seasonal_comparison": summaries.seasonal_comparison_from,
    "extreme_weather": summaries.extreme_weather_from,
    "city_humidity": summaries.city_humidity_from,
    "wind_stats": summaries.wind_stats_from,
    "temp_trend": trends.temp_trend_from,
    "precipitation_trend": trends.precipitation_trend_from,
    "annual_extreme_trend": trends.annual_extreme_trend_from,
}


def compute_all(clean: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """All ten results from one persisted monthly rollup; the caller unpersists the rollup."""
    rollup = summaries.monthly_rollup(clean).persist(StorageLevel.MEMORY_AND_DISK)
    return {name: fn(rollup) for name, fn in ANALYSES.items()}, rollup


def load_clean(spark: SparkSession, sources: list[tuple[str, str]]) -> DataFrame:
    """Clean rows from the first existing source, each given as (path, kind).

    Kinds: "parquet" (a published clean dataset), "csv" (a clean CSV copy, header lines inside
    dropped) and "raw" (a landed raw observation table, validated as it is read). Typically the
    published dataset first and a local copy after it.
    """
    from climetric.operators.quality import clean_observations
    from climetric.sources.tables import read_raw_observations

    kinds = dict(sources)

    def reader(s: SparkSession, path: str) -> DataFrame:
        kind = kinds[path]
        if kind == "csv":
            return read_clean_csv(s, path)
        if kind == "raw":
            return clean_observations(read_raw_observations(s, path))
        return s.read.parquet(path)
    return first_readable(spark, [p for p, _ in sources], reader)


def run_all_analyses(spark: SparkSession, clean: DataFrame, output_dir: str) -> DataFrame:
    """Compute the ten results, save each as JSON under ``output_dir`` (see ``result_path``), and
    return the rows of each saved dataset."""
    results, rollup = compute_all(clean)
    try:
        write_results_json(results, output_dir)
    finally:
        rollup.unpersist()
    return result_row_counts(spark, output_dir, list(results))
