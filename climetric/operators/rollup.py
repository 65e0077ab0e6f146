"""Decomposable measures over clean observation rows.

Every standard result is a function of a few sums, counts, minima and maxima,
which merge exactly at any grain. ``measure_rollup`` aggregates clean rows to a
chosen grain (for example city, year and month) and ``merge_rollup`` merges a
rollup to a coarser grain, so one persisted monthly rollup serves all results
and one shuffle of the daily data is enough.

Measures are held as integer tenths, so sums are exact and means round once.
The dated extremes (highest temp_max with its latest date, lowest temp_min with
its latest date) are packed into one BIGINT each, so they stay plain max/min
aggregates that run in a hash aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.functions.numbers import tenths
from climetric.schemas import COLD_THRESHOLD, HEAT_THRESHOLD, HEAVY_RAIN_THRESHOLD

_DATE_BITS = 22
_DATE_MASK = (1 << _DATE_BITS) - 1
_DATE_OFFSET = 1 << 20  # day numbers from about year -900 to 10580 pack into 22 bits


def _day_code(date: Column) -> Column:
    """1 + offset day number of a date, 0 for a null date."""
    return F.coalesce(F.unix_date(date).cast("long") + _DATE_OFFSET, F.lit(0).cast("long"))


def pack_max_latest(value: Column, date: Column) -> Column:
    """BIGINT whose maximum is the highest value and, among ties, the latest date."""
    return tenths(value) * (1 << _DATE_BITS) + _day_code(date)


def pack_min_latest(value: Column, date: Column) -> Column:
    """BIGINT whose minimum is the lowest value and, among ties, the latest date."""
    return tenths(value) * (1 << _DATE_BITS) + (F.lit(_DATE_MASK) - _day_code(date))


def unpack_value(packed: Column) -> Column:
    """The measure (one decimal) held in a packed extreme."""
    return F.shiftright(packed, _DATE_BITS).cast("double") / 10.0 + 0.0


def _date_from_code(code: Column) -> Column:
    return F.when(code > 0, F.date_from_unix_date((code - _DATE_OFFSET).cast("int")))


def unpack_max_date(packed: Column) -> Column:
    """The date held in a packed maximum (null for a row without a date)."""
    return _date_from_code(packed.bitwiseAND(F.lit(_DATE_MASK)))


def unpack_min_date(packed: Column) -> Column:
    """The date held in a packed minimum (null for a row without a date)."""
    return _date_from_code(F.lit(_DATE_MASK) - packed.bitwiseAND(F.lit(_DATE_MASK)))


def extreme_flags(heat: float = HEAT_THRESHOLD, cold: float = COLD_THRESHOLD,
                  heavy_rain: float = HEAVY_RAIN_THRESHOLD) -> dict[str, Column]:
    """Strict, independent extreme-day flags with their default thresholds."""
    return {
        "heat_days": F.col("temp_max") > F.lit(heat),
        "cold_days": F.col("temp_min") < F.lit(cold),
        "heavy_rain_days": F.col("precipitation") > F.lit(heavy_rain),
    }


# name -> (aggregate over clean rows, aggregate merging a rollup column of the same name)
def _measures(flags: dict[str, Column]) -> dict[str, tuple[Column, Column]]:
    m = {
        "rows": (F.count(F.lit(1)), F.sum("rows")),
        "temp_avg_t": (F.sum(tenths(F.col("temp_avg"))), F.sum("temp_avg_t")),
        "temp_avg_n": (F.count("temp_avg"), F.sum("temp_avg_n")),
        "humidity_t": (F.sum(tenths(F.col("humidity"))), F.sum("humidity_t")),
        "humidity_n": (F.count("humidity"), F.sum("humidity_n")),
        "precipitation_t": (F.sum(tenths(F.col("precipitation"))), F.sum("precipitation_t")),
        "wind_speed_t": (F.sum(tenths(F.col("wind_speed"))), F.sum("wind_speed_t")),
        "wind_speed_n": (F.count("wind_speed"), F.sum("wind_speed_n")),
        "wind_speed_max": (F.max("wind_speed"), F.max("wind_speed_max")),
        "wind_speed_min": (F.min("wind_speed"), F.min("wind_speed_min")),
        "hot_packed": (F.max(pack_max_latest(F.col("temp_max"), F.col("date"))), F.max("hot_packed")),
        "cold_packed": (F.min(pack_min_latest(F.col("temp_min"), F.col("date"))), F.min("cold_packed")),
    }
    for name, flag in flags.items():
        m[name] = (F.count_if(flag), F.sum(name))
    return m


def measure_rollup(clean: DataFrame, keys: list[str | Column], flags: dict[str, Column] | None = None
                   ) -> DataFrame:
    """Aggregate clean rows to ``keys`` with every decomposable measure."""
    ms = _measures(flags or extreme_flags())
    return clean.groupBy(*keys).agg(*[agg.alias(n) for n, (agg, _) in ms.items()])


def merge_rollup(rollup: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Merge a rollup to a coarser grain; the result equals ``measure_rollup`` at that grain."""
    ms = _measures(extreme_flags())
    present = [n for n in ms if n in rollup.columns]
    return rollup.groupBy(*keys).agg(
        *[ms[n][1].cast("long").alias(n) if n not in ("wind_speed_max", "wind_speed_min") else ms[n][1].alias(n)
          for n in present]
    )
