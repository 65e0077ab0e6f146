"""Serve results by name, or all twelve (cities, years and the ten analyses) as one bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.operators import views

BUNDLE_NAMES = ["cities", "years", "city_avg_temp", "city_temp_extremes", "monthly_precipitation",
                "seasonal_comparison", "extreme_weather", "city_humidity", "wind_stats", "temp_trend",
                "precipitation_trend", "annual_extreme_trend"]


def named_results(results: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten analyses plus the city and year lists derived from the yearly means."""
    out = {"cities": views.city_list(results["city_avg_temp"]),
           "years": views.year_list(results["city_avg_temp"])}
    out.update({n: views.ordered_result(df, n) for n, df in results.items()})
    return out


def result_bundle(results: dict[str, DataFrame], name: str | None = None) -> DataFrame:
    """One named result, or all twelve, as rows of (dataset, record JSON).

    Unknown names give no rows. Records keep null fields and Chinese text as is.
    """
    named = named_results(results)
    wanted = BUNDLE_NAMES if name is None else [n for n in BUNDLE_NAMES if n == name]
    out = None
    for n in wanted:
        df = named[n]
        one = df.select(F.lit(n).alias("dataset"),
                        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
        out = one if out is None else out.unionByName(one)
    if out is None:
        first = named["cities"]
        return first.select(F.lit("").alias("dataset"), F.lit("").alias("record")).where(F.lit(False))
    return out
