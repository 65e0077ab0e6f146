"""The standard climate summaries and related per-city statistics.

Each ``*_from`` function finishes a result from a measure rollup at its own
grain or finer (see ``rollup``); the plain function computes the same result
straight from clean observation rows with a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetric.functions.labels import season_of_month
from climetric.functions.numbers import from_tenths, mean_of_tenths, ratio_half_even, tenths
from climetric.operators.rollup import (
    measure_rollup,
    merge_rollup,
    unpack_max_date,
    unpack_min_date,
    unpack_value,
)

CITY_YEAR = ["city", "year"]
CITY_YEAR_MONTH = ["city", "year", "month"]


def monthly_rollup(clean: DataFrame) -> DataFrame:
    """All measures per city, year and month: the shared input of every standard result."""
    return measure_rollup(clean, CITY_YEAR_MONTH)


def city_month_rollup(clean: DataFrame) -> DataFrame:
    """The shared monthly aggregate with exact one-decimal sums, as a readable table."""
    r = monthly_rollup(clean)
    return r.select(
        "city", "year", "month", "rows",
        from_tenths("temp_avg_t").alias("temp_avg_sum"),
        from_tenths("humidity_t").alias("humidity_sum"),
        from_tenths("precipitation_t").alias("precipitation_sum"),
        from_tenths("wind_speed_t").alias("wind_speed_sum"),
        "wind_speed_max", "wind_speed_min",
        unpack_value(F.col("hot_packed")).alias("temp_max_max"),
        unpack_value(F.col("cold_packed")).alias("temp_min_min"),
        "heat_days", "cold_days", "heavy_rain_days",
    )


# ---- city and year -------------------------------------------------------------------

def city_avg_temp_from(rollup: DataFrame) -> DataFrame:
    """Yearly mean temperature per city from a rollup at city-and-year grain or finer."""
    r = merge_rollup(rollup, CITY_YEAR)
    return r.select("city", "year", mean_of_tenths("temp_avg_t", "temp_avg_n").alias("avg_temp"))


def city_avg_temp(clean: DataFrame) -> DataFrame:
    """Mean daily temperature per city and year, to one decimal."""
    return city_avg_temp_from(measure_rollup(clean, CITY_YEAR))


def city_humidity_from(rollup: DataFrame) -> DataFrame:
    """Yearly mean humidity per city from a rollup at city-and-year grain or finer."""
    r = merge_rollup(rollup, CITY_YEAR)
    return r.select("city", "year", mean_of_tenths("humidity_t", "humidity_n").alias("avg_humidity"))


def city_humidity(clean: DataFrame) -> DataFrame:
    """Mean relative humidity per city and year, to one decimal."""
    return city_humidity_from(measure_rollup(clean, CITY_YEAR))


def annual_precipitation_from(rollup: DataFrame) -> DataFrame:
    """Yearly precipitation per city from a rollup at city-and-year grain or finer."""
    r = merge_rollup(rollup, CITY_YEAR)
    return r.select("city", "year", from_tenths("precipitation_t").alias("total_precipitation"))


def annual_precipitation(clean: DataFrame) -> DataFrame:
    """Exact total precipitation per city and year."""
    return annual_precipitation_from(measure_rollup(clean, CITY_YEAR))


def yearly_extreme_days_from(rollup: DataFrame) -> DataFrame:
    """Yearly extreme-day counts per city from a rollup at city-and-year grain or finer."""
    r = merge_rollup(rollup, CITY_YEAR)
    return r.select(
        "city", "year",
        F.col("heat_days").alias("extreme_heat_days"),
        F.col("cold_days").alias("extreme_cold_days"),
        "heavy_rain_days",
    )


def yearly_extreme_days(clean: DataFrame) -> DataFrame:
    """Extreme heat, cold and heavy rain rows per city and year; all-zero years kept."""
    return yearly_extreme_days_from(measure_rollup(clean, CITY_YEAR))


def yearly_temp_records_from(rollup: DataFrame) -> DataFrame:
    """Yearly dated extremes per city from a rollup at city-and-year grain or finer."""
    r = merge_rollup(rollup, CITY_YEAR)
    return r.select(
        "city", "year",
        unpack_value(F.col("hot_packed")).alias("max_temp"),
        F.date_format(unpack_max_date(F.col("hot_packed")), "yyyy-MM-dd").alias("max_temp_date"),
        unpack_value(F.col("cold_packed")).alias("min_temp"),
        F.date_format(unpack_min_date(F.col("cold_packed")), "yyyy-MM-dd").alias("min_temp_date"),
    )


def yearly_temp_records(clean: DataFrame) -> DataFrame:
    """Highest temp_max and lowest temp_min per city and year, each with its latest date."""
    return yearly_temp_records_from(measure_rollup(clean, CITY_YEAR))


# ---- city, year and month / season ------------------------------------------------------

def monthly_precipitation_from(rollup: DataFrame) -> DataFrame:
    """Monthly precipitation per city from a rollup at city, year and month grain."""
    r = merge_rollup(rollup, CITY_YEAR_MONTH)
    return r.select("city", "year", "month", from_tenths("precipitation_t").alias("precipitation"))


def monthly_precipitation(clean: DataFrame) -> DataFrame:
    """Exact total precipitation per city, year and month; months without rows are absent."""
    return monthly_precipitation_from(monthly_rollup(clean))


def seasonal_comparison_from(rollup: DataFrame) -> DataFrame:
    """Seasonal mean temperature and precipitation from a monthly rollup."""
    r = merge_rollup(rollup, ["city", "year", season_of_month(F.col("month")).alias("season")])
    return r.select(
        "city", "year", "season",
        mean_of_tenths("temp_avg_t", "temp_avg_n").alias("avg_temp"),
        from_tenths("precipitation_t").alias("total_precipitation"),
    )


def seasonal_comparison(clean: DataFrame) -> DataFrame:
    """Mean temperature and total precipitation per city, year and season."""
    return seasonal_comparison_from(monthly_rollup(clean))


# ---- city ----------------------------------------------------------------------------

def city_temp_extremes_from(rollup: DataFrame) -> DataFrame:
    """Dated temperature extremes per city from a rollup at any grain finer than city."""
    r = merge_rollup(rollup, ["city"])
    return r.select(
        "city",
        unpack_value(F.col("hot_packed")).alias("max_temp"),
        F.date_format(unpack_max_date(F.col("hot_packed")), "yyyy-MM-dd").alias("max_temp_date"),
        unpack_value(F.col("cold_packed")).alias("min_temp"),
        F.date_format(unpack_min_date(F.col("cold_packed")), "yyyy-MM-dd").alias("min_temp_date"),
    )


def city_temp_extremes(clean: DataFrame) -> DataFrame:
    """Highest temp_max and lowest temp_min per city, each with the latest date it occurred."""
    return city_temp_extremes_from(measure_rollup(clean, ["city"]))


def wind_stats_from(rollup: DataFrame) -> DataFrame:
    """Wind statistics per city from a rollup at any grain finer than city."""
    r = merge_rollup(rollup, ["city"])
    return r.select(
        "city",
        mean_of_tenths("wind_speed_t", "wind_speed_n").alias("avg_wind_speed"),
        F.col("wind_speed_max").alias("max_wind_speed"),
        F.col("wind_speed_min").alias("min_wind_speed"),
    )


def wind_stats(clean: DataFrame) -> DataFrame:
    """Mean, highest and lowest daily maximum wind per city."""
    return wind_stats_from(measure_rollup(clean, ["city"]))


def extreme_weather_from(rollup: DataFrame) -> DataFrame:
    """Mean yearly extreme-day counts per city over the years it has rows, to one decimal."""
    per_year = merge_rollup(rollup.where(F.col("year").isNotNull()), CITY_YEAR)  # a missing year is no year
    per_city = per_year.groupBy("city").agg(
        F.count(F.lit(1)).alias("years"),
        *[F.sum(c).alias(c) for c in ("heat_days", "cold_days", "heavy_rain_days")],
    )

    def avg(c: str) -> Column:
        return ratio_half_even(F.col(c) * 10, F.col("years")).cast("double") / 10.0

    return per_city.select(
        "city",
        avg("heat_days").alias("avg_extreme_heat_days"),
        avg("cold_days").alias("avg_extreme_cold_days"),
        avg("heavy_rain_days").alias("avg_heavy_rain_days"),
    )


def extreme_weather(clean: DataFrame) -> DataFrame:
    """Mean yearly extreme-day counts per city over the years it has rows, to one decimal."""
    return extreme_weather_from(measure_rollup(clean, CITY_YEAR))


# ---- calendar month over all years ----------------------------------------------------------

def extreme_days_by_month_from(rollup: DataFrame) -> DataFrame:
    """Extreme-day counts per city and calendar month from a monthly rollup."""
    r = merge_rollup(rollup, ["city", "month"])
    return r.select("city", "month", "rows", "heat_days", "cold_days", "heavy_rain_days")


def extreme_days_by_month(clean: DataFrame) -> DataFrame:
    """Extreme heat, cold and heavy rain rows per city and calendar month over all years."""
    return extreme_days_by_month_from(measure_rollup(clean, ["city", "month"]))


def monthly_climatology_from(rollup: DataFrame) -> DataFrame:
    """Normals per city and calendar month; ``rollup`` must be at city, year and month grain."""
    per_month = rollup.groupBy("city", "month").agg(
        F.count("year").alias("years"),  # a missing year is no year
        F.sum("temp_avg_t").alias("temp_avg_t"), F.sum("temp_avg_n").alias("temp_avg_n"),
        F.sum("humidity_t").alias("humidity_t"), F.sum("humidity_n").alias("humidity_n"),
        F.sum("precipitation_t").alias("precipitation_t"),
    )
    return per_month.select(
        "city", "month",
        mean_of_tenths("temp_avg_t", "temp_avg_n").alias("avg_temp"),
        mean_of_tenths("humidity_t", "humidity_n").alias("avg_humidity"),
        F.col("years").cast("int").alias("years"),
        mean_of_tenths("precipitation_t", "years").alias("avg_monthly_precipitation"),
    )


def monthly_climatology(clean: DataFrame) -> DataFrame:
    """Mean temperature, humidity and monthly precipitation per city and calendar month."""
    return monthly_climatology_from(monthly_rollup(clean))


# ---- parameterised mean ----------------------------------------------------------------------

# Decimal places of each numeric clean column as written in the raw data.
DECIMALS = {"lat": 2, "lon": 2, "year": 0, "month": 0}


def keyed_mean(clean: DataFrame, measure: str = "pressure", keys: tuple[str, ...] = ("city", "month"),
               decimals: int | None = None) -> DataFrame:
    """Exact mean of ``measure`` per ``keys``, rounded to one decimal, halves to even.

    Values are summed as exact integers at their written number of decimals, so the
    only rounding is the final one.
    """
    places = DECIMALS.get(measure, 1) if decimals is None else decimals
    scale = 10 ** places
    agg = clean.groupBy(*keys).agg(
        F.sum(F.rint(F.col(measure) * float(scale)).cast("long")).alias("_s"),
        F.count(measure).alias("_n"),
    )
    if places >= 1:
        den = F.col("_n") * (scale // 10)
        mean = F.when(F.col("_n") > 0, ratio_half_even(F.col("_s"), den).cast("double") / 10.0)
    else:
        mean = F.when(F.col("_n") > 0, ratio_half_even(F.col("_s") * 10, F.col("_n")).cast("double") / 10.0)
    return agg.select(*keys, mean.alias("mean_value"))


# ---- other per-row statistics -------------------------------------------------------------------

def diurnal_range_by_year(clean: DataFrame) -> DataFrame:
    """Mean (one decimal) and largest daily temperature range per city and year."""
    rng = tenths(F.col("temp_max")) - tenths(F.col("temp_min"))
    agg = clean.groupBy(*CITY_YEAR).agg(
        F.sum(rng).alias("_t"), F.count(rng).alias("_n"), F.max(rng).alias("_max")
    )
    return agg.select("city", "year", mean_of_tenths("_t", "_n").alias("avg_range"),
                      from_tenths("_max").alias("max_range"))


def weather_type_frequency(clean: DataFrame) -> DataFrame:
    """Rows per city and weather label, with the label's share of the city's rows.

    The window runs over one city's labels only (a few dozen rows per city).
    """
    counts = clean.groupBy("city", "weather").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("city"))
    return counts.select("city", "weather", "rows", (F.col("rows") / total).alias("share"))


# Upper bounds (exclusive, mm) of the daily precipitation classes above dry.
RAIN_CLASSES = [("light", 10.0), ("moderate", 25.0), ("heavy", 50.0), ("rainstorm", 100.0)]


def rain_class(precipitation: Column) -> Column:
    """dry (0), light, moderate, heavy, rainstorm, severe (100 mm or more)."""
    expr = F.when(precipitation == 0, F.lit("dry"))
    for name, upper in RAIN_CLASSES:
        expr = expr.when(precipitation < upper, F.lit(name))
    return expr.otherwise(F.lit("severe"))


def rain_intensity_days(clean: DataFrame) -> DataFrame:
    """Rows per city, year and daily precipitation class."""
    return clean.groupBy("city", "year", rain_class(F.col("precipitation")).alias("intensity")).agg(
        F.count(F.lit(1)).alias("rows"))


def ingest_summary(clean: DataFrame) -> DataFrame:
    """Rows, distinct days and first and last date per city.

    Rows are first counted per city and day (combined map-side), so the distinct
    count never gathers a city's raw rows in one place.
    """
    per_day = clean.groupBy("city", "date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("city").agg(
        F.sum("n").alias("rows"),
        F.count("date").alias("distinct_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


# ---- long-term change per calendar month ---------------------------------------------------------

def monthly_warming_trend_from(rollup: DataFrame) -> DataFrame:
    """Per city and calendar month: least-squares slope (°C per year) of the month's mean temperature
    over the years that have it; ``rollup`` must be at city, year and month grain."""
    monthly = rollup.where(F.col("year").isNotNull() & (F.col("temp_avg_n") > 0)).select(
        "city", "month", "year", (F.col("temp_avg_t").cast("double") / (F.col("temp_avg_n") * 10)).alias("_m"))
    agg = monthly.groupBy("city", "month").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope(F.col("_m"), F.col("year").cast("double")).alias("slope_per_year"),
    )
    return agg.where(F.col("years") >= 2)


def monthly_warming_trend(clean: DataFrame) -> DataFrame:
    """Per city and calendar month, the °C-per-year slope of the month's mean temperature."""
    return monthly_warming_trend_from(monthly_rollup(clean))


def monthly_precipitation_anomaly_from(rollup: DataFrame) -> DataFrame:
    """Each month's precipitation total minus the city's mean total for that calendar month over its
    years; ``rollup`` must be at city, year and month grain. Not rounded."""
    normal = rollup.groupBy("city", "month").agg(
        (F.sum("precipitation_t").cast("double") / F.nullif(F.count("year") * 10, F.lit(0))).alias("normal_precipitation"))
    total = from_tenths("precipitation_t")
    return rollup.select("city", "year", "month", total.alias("precipitation")).join(
        normal, ["city", "month"]).select(
        "city", "year", "month", "precipitation", "normal_precipitation",
        (F.col("precipitation") - F.col("normal_precipitation")).alias("anomaly"))


def monthly_precipitation_anomaly(clean: DataFrame) -> DataFrame:
    """Each month's precipitation minus the city's normal for that calendar month."""
    return monthly_precipitation_anomaly_from(monthly_rollup(clean))
