"""Validation of raw observation rows.

A raw row is kept when temp_avg, humidity, precipitation and pressure are each
text for a finite number inside inclusive bounds. Nothing else is checked, so
outliers in other columns (temp_max 999.0) are kept. Header lines repeated in
the data fail the check like any other junk. Kept rows are typed strictly:
text that is not a valid date or number in a kept row fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.functions.numbers import decimal_in_range, decimal_number, strict_date, strict_int, strict_number, text_problem
from climetric.schemas import OBSERVATION_COLUMNS, VALID_RANGES

CHECKED_COLUMNS = list(VALID_RANGES)
TEXT_COLUMNS = OBSERVATION_COLUMNS


def column_ok(name: str, bounds: tuple[float | None, float | None]) -> Column:
    """True when the text column holds a finite number within bounds; never null."""
    return F.coalesce(decimal_in_range(name, *bounds), F.lit(False))


def is_valid(ranges: Mapping[str, tuple[float | None, float | None]] = VALID_RANGES) -> Column:
    """The row predicate of validation, as one boolean column expression."""
    return reduce(lambda a, b: a & b, [column_ok(c, b) for c, b in ranges.items()])


def typed_in_range(ranges: Mapping[str, tuple[float | None, float | None]] = VALID_RANGES) -> Column:
    """The same rule for columns that are numbers already; null and NaN fail."""
    checks = []
    for name, (low, high) in ranges.items():
        ok = F.col(name).isNotNull() & (F.abs(name) < float("inf"))
        ok = ok if low is None else ok & (F.col(name) >= low)
        checks.append(ok if high is None else ok & (F.col(name) <= high))
    return reduce(lambda a, b: a & b, checks)


def is_header(columns: list[str] = TEXT_COLUMNS) -> Column:
    """A header line repeated inside the data: every text column equals its own name."""
    return F.struct(*columns) == F.struct(*[F.lit(c).alias(c) for c in columns])


def _first_failing(ranges: Mapping[str, tuple[float | None, float | None]]) -> Column:
    """Name and text of the first checked column that fails; null for a valid row."""
    return F.coalesce(*[F.when(~column_ok(c, b), F.struct(F.lit(c).alias("name"), F.col(c).alias("text"))) for c, b in ranges.items()])


def _reason(failing: str) -> Column:
    problem = F.coalesce(text_problem(f"{failing}.text"), F.lit("out_of_range"))
    return F.when(is_header(), F.lit("header")).when(F.col(failing).isNotNull(), F.concat(f"{failing}.name", F.lit(":"), problem))


def typed_observations(kept: DataFrame) -> DataFrame:
    """Type already validated raw rows: DATE, INT and DOUBLE columns, text kept as written."""
    cols = []
    for c in OBSERVATION_COLUMNS:
        if c in ("city", "wind_direction", "weather"):
            cols.append(F.col(c))
        elif c == "date":
            cols.append(strict_date(c, c).alias(c))
        elif c in ("year", "month"):
            cols.append(strict_int(c, c).alias(c))
        elif c in VALID_RANGES:
            cols.append(F.col(c).try_cast("double").alias(c))
        else:
            cols.append(strict_number(c, c).alias(c))
    return kept.select(*cols, "loaded_at")


def clean_observations(raw: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]] = VALID_RANGES
                       ) -> DataFrame:
    """Keep valid raw rows (repeats included) and type them."""
    return typed_observations(raw.where(is_valid(ranges)))


def quarantine_invalid_rows(raw: DataFrame,
                            ranges: Mapping[str, tuple[float | None, float | None]] = VALID_RANGES) -> DataFrame:
    """Every removed raw row, unchanged, with the reason it failed: 'header', or COLUMN:KIND for the first failing column.

    The column is found first and its text judged once, which keeps the generated code short enough to be compiled.
    """
    removed = raw.where(~is_valid(ranges)).withColumn("_failing", _first_failing(ranges))
    return removed.withColumn("reason", _reason("_failing")).drop("_failing")


def cleaning_report(raw: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]] = VALID_RANGES
                    ) -> DataFrame:
    """One row: rows read, rows removed by validation and rows kept."""
    ok = is_valid(ranges)
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~ok).alias("removed_rows"),
        F.count_if(ok).alias("kept_rows"),
    )


def rejected_rows_by_city(raw: DataFrame,
                          ranges: Mapping[str, tuple[float | None, float | None]] = VALID_RANGES) -> DataFrame:
    """Per city text (header lines left out): rows, removed rows and the removed share."""
    return (
        raw.where(~is_header())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~is_valid(ranges)).alias("removed_rows"))
        .withColumn("removed_share", F.col("removed_rows") / F.col("rows"))
    )


def rejections_by_elevation_band(raw: DataFrame, catalog: DataFrame, band_m: int = 500,
                                 ranges: Mapping[str, tuple[float | None, float | None]] = VALID_RANGES
                                 ) -> DataFrame:
    """Raw, removed and pressure-failed rows per elevation band of the catalog city.

    Rows are pre-aggregated per city before the catalog join, so the join input is one
    row per city however many rows a city holds.
    """
    per_city = (
        raw.where(~is_header())
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~is_valid(ranges)).alias("removed_rows"),
            F.count_if(~column_ok("pressure", ranges["pressure"])).alias("pressure_failed_rows"),
        )
    )
    band = (F.floor(F.col("elevation_m") / band_m) * band_m).cast("int")
    return (
        per_city.join(catalog.select("city", band.alias("elevation_band")), "city")
        .groupBy("elevation_band")
        .agg(*[F.sum(c).alias(c) for c in ("rows", "removed_rows", "pressure_failed_rows")])
    )


def elevation_validity(raw: DataFrame, catalog: DataFrame, scale_height_m: float = 8434.5) -> DataFrame:
    """Raw rows without header lines, with their city's elevation_m, whether validation keeps them (``fixed``)
    and whether it would with pressure bounds lowered to the city's elevation (``adjusted``).

    Air pressure falls with height by a factor e for each ``scale_height_m``. Cities without a known
    elevation keep the usual bounds.
    """
    rows = raw.where(~is_header()).join(catalog.select("city", "elevation_m"), "city", "left")
    lower = F.exp(-F.coalesce("elevation_m", F.lit(0.0)) / scale_height_m)
    pressure = F.coalesce(decimal_number("pressure").between(VALID_RANGES["pressure"][0] * lower, VALID_RANGES["pressure"][1] * lower), F.lit(False))
    others = is_valid({c: b for c, b in VALID_RANGES.items() if c != "pressure"})
    return rows.withColumns({"fixed": is_valid(), "adjusted": others & pressure})


def elevation_adjusted_report(judged: DataFrame, band_m: int = 500) -> DataFrame:
    """Per elevation band of ``elevation_validity``: rows, rows kept by either rule, and rows that only one keeps."""
    band = (F.floor(F.col("elevation_m") / band_m) * band_m).cast("int").alias("elevation_band")
    counts = {"fixed_kept_rows": F.col("fixed"), "adjusted_kept_rows": F.col("adjusted"),
              "regained_rows": F.col("adjusted") & ~F.col("fixed"), "lost_rows": F.col("fixed") & ~F.col("adjusted")}
    return judged.groupBy(band).agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in counts.items()])
