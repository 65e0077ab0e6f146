"""Refresh a published dataset year by year, and list what that changed in the results.

The dataset is a table of parts, one for each year (see ``sources.parts``). A refresh writes the years that
new rows touch and commits them together; files of other years stay as they are. Until then, and if it
fails, readers see the publication before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.operators.summaries import monthly_rollup
from climetric.plans.analyses import ANALYSES
from climetric.schemas import CLEAN_SCHEMA, RESULT_KEYS, RESULT_SCHEMAS, STORED_RESULTS
from climetric.sources.parts import read_parts, write_parts

KEYS = {"city": "STRING", "year": "INT", "month": "INT", "season": "STRING"}
SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA)


def publish_years(spark: SparkSession, clean: DataFrame, location: str) -> list[str]:
    """Make ``clean`` the published rows of its years; returns those years."""
    return write_parts(spark, clean.hint("rebalance", "year"), location, F.col("year"))


def read_years(spark: SparkSession, location: str, years: list[str] | None = None) -> DataFrame:
    """The published rows, or those of some years."""
    return read_parts(spark, location, SCHEMA, years)


def result_values(rollup: DataFrame) -> DataFrame:
    """Every measure of the seven flat results as (result, city, year, month, season, measure, value)."""
    tables = []
    for name in STORED_RESULTS:
        fields = [f.split() for f in RESULT_SCHEMAS[name].split(", ")]
        measures = [c for c, kind in fields if c not in RESULT_KEYS[name] and kind == "DOUBLE"]
        keys = [(F.col(k) if k in RESULT_KEYS[name] else F.lit(None)).cast(kind).alias(k) for k, kind in KEYS.items()]
        values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("v")
        tables.append(ANALYSES[name](rollup).select(F.lit(name).alias("result"), *keys, values).select("result", *KEYS, "v.*"))
    return reduce(DataFrame.unionByName, tables)


def changed_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Values of ``result_values`` that differ; a row that one side lacks counts as null there."""
    old = before.select("*", F.lit(None).cast("double").alias("new_value")).withColumnRenamed("value", "old_value")
    new = after.select("*", F.lit(None).cast("double").alias("old_value")).withColumnRenamed("value", "new_value")
    return (old.unionByName(new).groupBy("result", *KEYS, "measure")  # grouping takes null keys as equal
            .agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def refresh_published_results(spark: SparkSession, clean: DataFrame, arrived: Column, location: str) -> DataFrame:
    """Publish again the years that rows marked ``arrived`` touch, and return every result value that changed.

    ``clean`` holds all rows, the arrived ones among them. Both sets of results come from published data.
    Without arrived rows nothing is written and nothing changes.
    """
    before = monthly_rollup(read_years(spark, location)).checkpoint()
    touched = F.broadcast(clean.where(arrived).select(F.col("year").alias("_year")).distinct())  # joining by shuffle would put a year's rows in one task
    publish_years(spark, clean.join(touched, F.col("year").eqNullSafe(F.col("_year")), "left_semi"), location)
    after = monthly_rollup(read_years(spark, location)).checkpoint()
    return changed_results(result_values(before), result_values(after))
