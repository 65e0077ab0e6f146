"""Operators at the grain of one city and one day.

Raw rows may repeat a city day many times (reloads, re-fetches); a hot city can
hold a large share of all rows. Everything here first aggregates to one row per
city and day with map-side combining, so a per-city window afterwards holds at
most one row per calendar day, however many copies were loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetric.functions.numbers import tenths
from climetric.schemas import OBSERVATION_COLUMNS

MEASURE_VERSION_COLUMNS = [
    "temp_avg", "temp_max", "temp_min", "humidity", "precipitation", "wind_speed", "pressure", "weather",
]


# Order in which rows sharing the greatest loaded_at are compared; a narrow pick over a prefix of it
# chooses the same values as the full pick.
LATEST_TIE_ORDER = ["temp_avg", "year"] + [c for c in OBSERVATION_COLUMNS
                                           if c not in ("city", "date", "temp_avg", "year")]


def latest_daily_observations(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per city and date: the clean row loaded last.

    ``max`` over a struct led by loaded_at picks the latest row; rows sharing it are ordered by
    ``LATEST_TIE_ORDER``, so the result is deterministic and idempotent. With ``columns`` (a prefix
    of that order), only those columns are parsed, carried and returned, with the same values the
    full pick gives.

    Rows are dealt by city and day first: most days have one row, so combining them before the shuffle
    would only sort every input task's rows for nothing.
    """
    rest = LATEST_TIE_ORDER if columns is None else list(columns)
    if rest != LATEST_TIE_ORDER[:len(rest)]:
        raise ValueError(f"columns must be a prefix of {LATEST_TIE_ORDER}")
    best = F.max(F.struct("loaded_at", *rest)).alias("_best")
    picked = clean.select("city", "date", "loaded_at", *rest).repartition("city", "date").groupBy("city", "date").agg(best).select(
        "city", "date", *[F.col(f"_best.{c}").alias(c) for c in rest], F.col("_best.loaded_at").alias("loaded_at"))
    if columns is None:
        return picked.select(*OBSERVATION_COLUMNS, "loaded_at")
    return picked


def duplicate_days_report(clean: DataFrame) -> DataFrame:
    """City days with two or more clean rows: copies, distinct measure versions, load span.

    Two-level aggregation: rows collapse to one per version first, so a day loaded
    thousands of times with few distinct values shuffles only those few versions.
    """
    versions = clean.groupBy("city", "date", *MEASURE_VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    per_day = versions.groupBy("city", "date").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return per_day.where(F.col("copies") >= 2)


def _days_in_year(year):
    return F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))


def missing_days_by_year(clean: DataFrame) -> DataFrame:
    """Per city and year within the city's span of years: expected, observed and missing days.

    Each observed year also stands for the unobserved years up to the city's next observed year
    (found with ``lead`` over the city's years), so no calendar is joined back to the data.
    """
    observed = (
        clean.groupBy("city", "year", "date").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("city", "year").agg(F.count("date").alias("_obs"))
    )
    dated = observed.where(F.col("year").isNotNull())
    nxt = F.lead("year").over(Window.partitionBy("city").orderBy("year"))
    spans = dated.withColumn("_next", nxt).select(
        "city", "year", "_obs", F.explode(F.sequence("year", F.coalesce(F.col("_next") - 1, F.col("year")))).alias("_y"))
    observed_days = F.when(F.col("_y") == F.col("year"), F.col("_obs")).otherwise(0).cast("int")
    expected = _days_in_year(F.col("_y")).cast("int")
    return spans.select(
        "city", F.col("_y").alias("year"), expected.alias("expected_days"), observed_days.alias("observed_days"),
        (expected - observed_days).alias("missing_days"),
    )


def station_gap_report(clean: DataFrame, tolerated_days: int = 1) -> DataFrame:
    """Runs of more than ``tolerated_days`` dates without clean rows between two days of a city, to request again."""
    days = clean.where(F.col("date").isNotNull()).select("city", "date").distinct()
    gaps = days.withColumn("_next", F.lead("date").over(Window.partitionBy("city").orderBy("date")))
    missing = (F.datediff("_next", "date") - 1).cast("int")
    return gaps.where(missing > tolerated_days).select(
        "city", F.date_add("date", 1).alias("start_date"), F.date_sub("_next", 1).alias("end_date"), missing.alias("missing_days"))


def late_loaded_rows(clean: DataFrame, late_after_hours: int = 720) -> DataFrame:
    """Per city: first and last load time and the rows loaded over 30 days after the first.

    Rows are counted per city and load time first, so one scan is enough and a city that holds many
    rows has no more to compare than its loads.
    """
    loads = clean.groupBy("city", "loaded_at").agg(F.count(F.lit(1)).alias("_rows"))
    first = F.min("loaded_at").over(Window.partitionBy("city"))
    late = F.col("loaded_at") > F.col("first_loaded_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    return loads.withColumn("first_loaded_at", first).groupBy("city", "first_loaded_at").agg(
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum(F.when(late, F.col("_rows")).otherwise(0)).alias("late_rows"))


def _daily_mean(clean: DataFrame) -> DataFrame:
    return clean.groupBy("city", "date").agg(
        F.sum(tenths(F.col("temp_avg"))).alias("_t"), F.count("temp_avg").alias("_n"))


def daily_temperature_anomaly(clean: DataFrame) -> DataFrame:
    """Each city day's mean temperature minus the city's all-years mean for that calendar month."""
    day = _daily_mean(clean).withColumn("_m", F.month("date"))
    month = Window.partitionBy("city", "_m")
    joined = day.where(F.col("city").isNotNull() & F.col("_m").isNotNull()).withColumns(
        {"_nt": F.sum("_t").over(month), "_nn": F.sum("_n").over(month)})
    day_temp = F.col("_t").cast("double") / (F.col("_n") * 10)
    normal_temp = F.col("_nt").cast("double") / (F.col("_nn") * 10)
    return joined.select("city", "date", day_temp.alias("day_temp"), normal_temp.alias("normal_temp"),
                         (day_temp - normal_temp).alias("anomaly"))


def rolling_7day_mean_temperature(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of temp_avg over the present dates among d-6..d, per city and date.

    ``daily`` holds one row per city and date (see ``latest_daily_observations``); the
    range frame is over day numbers, so missing dates are skipped, never zero.
    """
    d = daily.where(F.col("date").isNotNull()).select(
        "city", "date", F.unix_date("date").alias("_d"), tenths(F.col("temp_avg")).alias("_t"))
    w = Window.partitionBy("city").orderBy("_d").rangeBetween(-(days - 1), 0)
    return d.select(
        "city", "date",
        F.count("_t").over(w).cast("int").alias("days_in_window"),
        (F.sum("_t").over(w).cast("double") / (F.count("_t").over(w) * 10)).alias("mean_temp"),
    )


def missing_day_interpolation(daily: DataFrame) -> DataFrame:
    """Every date from a city's first to last date; missing ones linearly interpolated.

    Each present day expands to itself and the missing days before the city's next present day
    (found with ``lead``), interpolating towards that day, so a city's frame holds one row per
    present day and no calendar is joined back.
    """
    d = daily.where(F.col("date").isNotNull() & F.col("temp_avg").isNotNull()).select("city", "date", "temp_avg")
    w = Window.partitionBy("city").orderBy("date")
    with_next = d.select("city", "date", "temp_avg",
                         F.lead("date").over(w).alias("_nd"), F.lead("temp_avg").over(w).alias("_nv"))
    gap = F.coalesce(F.datediff("_nd", "date"), F.lit(1))
    expanded = with_next.select("city", "date", "temp_avg", "_nd", "_nv",
                                F.explode(F.sequence(F.lit(0), gap - 1)).alias("_k"))
    expanded = expanded.withColumn("_day", F.date_add("date", F.col("_k")))
    frac = F.col("_k").cast("double") / F.datediff("_nd", "date")
    filled = F.col("_k") > 0
    value = F.when(filled, F.col("temp_avg") + (F.col("_nv") - F.col("temp_avg")) * frac).otherwise(F.col("temp_avg"))
    return expanded.select("city", F.col("_day").alias("date"), value.alias("temp_avg"), filled.alias("filled"))


def daily_hottest_city(clean: DataFrame) -> DataFrame:
    """For each date, the city or cities whose clean rows hold that date's highest temp_max."""
    per_city = clean.where(F.col("date").isNotNull()).groupBy("date", "city").agg(
        F.max("temp_max").alias("temp_max"))
    per_date = per_city.groupBy("date").agg(F.max("temp_max").alias("temp_max"))
    return per_city.join(per_date, ["date", "temp_max"], "left_semi").select("date", "city", "temp_max")


def refetch_revisions(collected: DataFrame, clean: DataFrame) -> DataFrame:
    """Pairs of a payload day and a stored clean row of the same city and date that disagree.

    Identical clean rows are collapsed to one row with a multiplicity before the join and
    re-expanded after it, so repeated loads do not multiply the join input.
    """
    stored = clean.groupBy("city", "date", "loaded_at", "temp_avg", "precipitation").agg(
        F.count(F.lit(1)).alias("_copies"))
    fresh = collected.select("fetch_id", "day_index", "city", "date",
                             F.col("temp_avg").alias("new_temp_avg"),
                             F.col("precipitation").alias("new_precipitation"))
    differs = ~F.col("temp_avg").eqNullSafe(F.col("new_temp_avg")) | \
        ~F.col("precipitation").eqNullSafe(F.col("new_precipitation"))
    pairs = fresh.join(stored, ["city", "date"]).where(differs)
    return pairs.select(
        "fetch_id", "day_index", "city", "date", "loaded_at",
        F.col("temp_avg").alias("raw_temp_avg"), "new_temp_avg",
        F.col("precipitation").alias("raw_precipitation"), "new_precipitation",
        F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")
