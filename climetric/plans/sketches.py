"""Stored day masks per city and month, renewed only where rows land late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.operators.day_masks import MASKS, day_masks, merge_masks
from climetric.sources.parts import read_parts, write_parts


def store_day_masks(spark: SparkSession, arriving: DataFrame, location: str) -> list[str]:
    """Merge the days of ``arriving`` clean rows into the masks at ``location``; returns the months rewritten."""
    new = day_masks(arriving).checkpoint()
    month = F.format_string("%04d-%02d", "year", "month")
    touched = [r[0] for r in new.select(month).distinct().collect()]
    return write_parts(spark, merge_masks(read_parts(spark, location, MASKS, touched), new), location, month) if touched else []


def read_day_masks(spark: SparkSession, location: str) -> DataFrame:
    """All stored masks."""
    return read_parts(spark, location, MASKS)
