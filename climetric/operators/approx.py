"""Approximate per-city statistics from mergeable sketches (combined map-side, no sort)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_temp_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentiles of temp_avg per city (rank error about 1/accuracy)."""
    q = F.percentile_approx("temp_avg", [0.1, 0.5, 0.9], accuracy)
    return clean.groupBy("city").agg(q.alias("_q")).select(
        "city", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def approx_distinct_days(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct observed dates per city and year."""
    return clean.groupBy("city", "year").agg(
        F.approx_count_distinct("date", rsd).cast("long").alias("distinct_days_estimate"))
