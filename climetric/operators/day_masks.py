"""Distinct days from small stored summaries: which days of a month a city has observations on, as the bits of one integer.

Masks merge by OR over any group, so distinct-day counts at every grain are exact and need no observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASKS = "city STRING, year INT, month INT, days INT"


def day_masks(clean: DataFrame) -> DataFrame:
    """One mask per city and month (of the date); rows without a date are left out."""
    return (clean.where(F.col("date").isNotNull()).groupBy("city", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth("date") - 1)).alias("days")))


def merge_masks(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """The masks of both together."""
    return stored.unionByName(arriving).groupBy("city", "year", "month").agg(F.bit_or("days").alias("days"))


def distinct_days(masks: DataFrame) -> DataFrame:
    """Distinct days per city, per city and year, and over all cities per month, per year and in all.

    Columns that a group does not have are null.
    """
    none, count = F.lit(None), F.sum(F.bit_count("days")).cast("long").alias("distinct_days_estimate")
    own = masks.rollup("city", "year").agg(count).where("city IS NOT NULL").select(
        "city", "year", none.cast("int").alias("month"), "distinct_days_estimate")
    # a date that several cities share counts once
    shared = masks.groupBy("year", "month").agg(F.bit_or("days").alias("days")).rollup("year", "month").agg(count)
    return own.unionByName(shared.select(none.cast("string").alias("city"), "year", "month", "distinct_days_estimate"))
