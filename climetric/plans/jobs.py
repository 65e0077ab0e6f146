"""Every job over a folder of landed tables, as ``job(spark, folder) -> DataFrame``.

``folder`` holds ``raw_observations.parquet``, ``city_catalog.parquet`` and
``api_payloads.parquet``. Jobs that write data put it in a fresh folder under
the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.operators import (
    approx,
    change_points,
    daily,
    drought,
    extremes,
    geography,
    history,
    ingest,
    models,
    quality,
    similarity,
    spells,
    summaries,
    trends,
    views,
)
from climetric.operators.rollup import measure_rollup
from climetric.plans import analyses, bundle, catch_up, pipeline, publish
from climetric.session import job_dir, shared_dir
from climetric.sources import tables

log = logging.getLogger(__name__)

# Defaults of the parameterised lookups: the city and year they show.
DEFAULT_CITY = "霁澜"
DEFAULT_YEAR = 2024


def raw(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's raw observation lines."""
    return tables.read_raw_observations(spark, f"{folder}/raw_observations.parquet")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's city catalog."""
    return tables.read_city_catalog(spark, f"{folder}/city_catalog.parquet")


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's landed API responses."""
    return tables.read_api_payloads(spark, f"{folder}/api_payloads.parquet")


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Raw observations kept by validation, typed."""
    return quality.clean_observations(raw(spark, folder))


def latest(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """One clean row per city and day, the latest loaded (optionally only some columns)."""
    return daily.latest_daily_observations(clean(spark, folder), columns)


# ---- collection -------------------------------------------------------------------------------

def collect_daily_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows from usable payloads of catalog cities, appended as raw text to a raw observation
    file; returns the typed rows."""
    rows = ingest.collect_daily_observations(payloads(spark, folder), catalog(spark, folder))
    out = job_dir(spark, "collect_daily_observations")
    ingest.as_raw_text(rows, F.current_timestamp()).write.mode("append").parquet(f"{out}/raw_observations")
    return rows


def incremental_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Existing raw rows plus rows of pending cities, written as a new raw file and read back.

    The existing file is only read; the result goes to a new location. Rows, cities and days
    added per city are logged.
    """
    out = job_dir(spark, "incremental_collect")
    existing = raw(spark, folder)
    merged = ingest.incremental_collect(existing, payloads(spark, folder), catalog(spark, folder),
                                        F.current_timestamp())
    merged.write.mode("errorifexists").parquet(f"{out}/raw_observations")
    written = spark.read.parquet(f"{out}/raw_observations")
    added = written.join(existing.select("city").distinct(), "city", "left_anti")
    for r in ingest.load_report(added).collect():
        log.info("added %s: %d rows, %d days", r["city"], r["rows"], r["days"])
    return written


def pending_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog cities no raw row names yet, with the day range to request."""
    return ingest.pending_cities(catalog(spark, folder), raw(spark, folder))


def payload_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed response: usable, day count, incomplete days, malformed arrays, in catalog."""
    return ingest.payload_quality_report(payloads(spark, folder), catalog(spark, folder))


def catalog_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog city: collected, raw rows, usable and failed payloads, last fetch time."""
    return ingest.catalog_coverage_report(catalog(spark, folder), raw(spark, folder), payloads(spark, folder))


def refetch_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Payload days that disagree with stored clean rows of the same city and date."""
    collected = ingest.collect_daily_observations(payloads(spark, folder), catalog(spark, folder))
    return daily.refetch_revisions(collected, clean(spark, folder))


def catch_up_collection_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Work through all fetch dates in order, extending one raw table; one row per city added."""
    return catch_up.catch_up_collection_runs(spark, f"{folder}/raw_observations.parquet", payloads(spark, folder), catalog(spark, folder),
                                             f"{job_dir(spark, 'catch_up')}/raw_table")


def reconcile_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One record per city day from stored rows and API responses, written and read back."""
    out, landed = job_dir(spark, "reconcile_observations"), payloads(spark, folder)
    collected = ingest.collect_daily_observations(landed, catalog(spark, folder))
    history.reconcile_observations(clean(spark, folder), collected, landed).write.parquet(f"{out}/daily")
    return spark.read.parquet(f"{out}/daily")


# ---- validation ----------------------------------------------------------------------------------

def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Validated typed rows, written as the clean observation dataset and read back.

    Rows read, removed and kept are logged; both counts come from Parquet footers.
    """
    out = job_dir(spark, "clean_observations")
    source = raw(spark, folder)
    quality.clean_observations(source).write.mode("errorifexists").parquet(f"{out}/clean")
    written = spark.read.parquet(f"{out}/clean")
    total, kept = source.count(), written.count()
    log.info("cleaning: %d rows read, %d removed, %d kept", total, total - kept, kept)
    return written


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, removed by validation and kept."""
    return quality.cleaning_report(raw(spark, folder))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Removed rows with reasons, written apart from the clean rows and read back."""
    out = job_dir(spark, "quarantine_invalid_rows")
    quality.quarantine_invalid_rows(raw(spark, folder)).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def rejected_rows_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Share of raw rows removed by validation, per city."""
    return quality.rejected_rows_by_city(raw(spark, folder))


def rejections_by_elevation_band(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, removed and pressure-failed rows per 500 m elevation band."""
    return quality.rejections_by_elevation_band(raw(spark, folder), catalog(spark, folder))


def elevation_adjusted_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows kept when pressure is judged by each city's elevation, and compare both rules per elevation band."""
    judged = quality.elevation_validity(raw(spark, folder), catalog(spark, folder))
    quality.typed_observations(judged.where("adjusted")).write.parquet(f"{job_dir(spark, 'elevation_adjusted')}/clean")
    return quality.elevation_adjusted_report(judged)


def publish_clean_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean rows by year as a new version and count the rows read back per year."""
    location = f"{shared_dir(spark)}/published_observations"  # lasting, so that each run replaces the one before
    _, per_year = publish.publish_clean_dataset(spark, clean(spark, folder), location)
    return per_year


# ---- standard analyses ----------------------------------------------------------------------------

def city_avg_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily temperature per city and year."""
    return summaries.city_avg_temp(clean(spark, folder))


def city_temp_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest maximum and lowest minimum temperature per city, with their latest dates."""
    return summaries.city_temp_extremes(clean(spark, folder))


def monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Total precipitation per city, year and month."""
    return summaries.monthly_precipitation(clean(spark, folder))


def seasonal_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature and total precipitation per city, year and season."""
    return summaries.seasonal_comparison(clean(spark, folder))


def yearly_extreme_days(spark: SparkSession, folder: str) -> DataFrame:
    """Extreme heat, cold and heavy rain days per city and year."""
    return summaries.yearly_extreme_days(clean(spark, folder))


def extreme_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean yearly extreme-day counts per city."""
    return summaries.extreme_weather(clean(spark, folder))


def city_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean relative humidity per city and year."""
    return summaries.city_humidity(clean(spark, folder))


def wind_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, highest and lowest daily maximum wind per city."""
    return summaries.wind_stats(clean(spark, folder))


def annual_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Total precipitation per city and year."""
    return summaries.annual_precipitation(clean(spark, folder))


def keyed_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean surface pressure per city and calendar month."""
    return summaries.keyed_mean(clean(spark, folder), "pressure", ("city", "month"))


def temp_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly mean temperature per city with year-over-year and whole-period changes."""
    return trends.temp_trend(clean(spark, folder))


def precipitation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly precipitation per city with year-over-year and whole-period changes."""
    return trends.precipitation_trend(clean(spark, folder))


def annual_extreme_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly extreme-day counts per city in year order."""
    return trends.annual_extreme_trend(clean(spark, folder))


def humidity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly mean humidity per city with year-over-year and whole-period changes."""
    return trends.humidity_trend(clean(spark, folder))


def city_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The shared monthly aggregate from which the standard results derive."""
    return summaries.city_month_rollup(clean(spark, folder))


def run_all_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """All ten analyses over the published clean dataset when there is one, else over the folder's
    raw observations validated as they are read; saved as JSON datasets."""
    out = job_dir(spark, "run_all_analyses")
    sources = [(f"{folder}/published_observations", "parquet"), (f"{folder}/raw_observations.parquet", "raw")]
    return analyses.run_all_analyses(spark, analyses.load_clean(spark, sources), f"{out}/results")


def end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    """Collect, clean, publish, analyse and store in order; one status row per stage."""
    out = job_dir(spark, "end_to_end_run")
    return pipeline.end_to_end_run(spark, raw(spark, folder), payloads(spark, folder), catalog(spark, folder),
                                   out, f"{out}/published", f"{out}/tables", F.current_timestamp())


def result_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve named results from one checkpointed monthly rollup."""
    rollup = summaries.monthly_rollup(clean(spark, folder)).checkpoint()
    return bundle.result_bundle({name: fn(rollup) for name, fn in analyses.ANALYSES.items()})


# ---- views -------------------------------------------------------------------------------------

def city_list(spark: SparkSession, folder: str) -> DataFrame:
    """Cities that have yearly mean temperatures, in code point order."""
    return views.city_list(city_avg_temp(spark, folder))


def year_list(spark: SparkSession, folder: str) -> DataFrame:
    """Years that have yearly mean temperatures, ascending."""
    return views.year_list(city_avg_temp(spark, folder))


def city_avg_temp_lookup(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Yearly mean temperatures of one city."""
    return views.by_city(city_avg_temp(spark, folder), city)


def monthly_precipitation_lookup(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                                 year: int = DEFAULT_YEAR) -> DataFrame:
    """Monthly precipitation totals of one city in one year."""
    return views.by_city_year(monthly_precipitation(spark, folder), city, year)


def seasonal_lookup(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Seasonal temperature and precipitation rows of one city."""
    return views.by_city(seasonal_comparison(spark, folder), city)


def latest_year_temps(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly means are checkpointed first: both the latest year and the rows of it come from them."""
    return views.latest_year_temps(city_avg_temp(spark, folder).checkpoint())


def serve_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The overview record; its three parts share one city-and-year rollup, checkpointed so the
    observations are read once."""
    rollup = measure_rollup(clean(spark, folder), ["city", "year"]).checkpoint()
    return views.overview(summaries.city_avg_temp_from(rollup), summaries.city_temp_extremes_from(rollup),
                          summaries.extreme_weather_from(rollup))


def hottest_cities_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten cities by yearly mean temperature per year, ties sharing a rank."""
    return views.hottest_cities_by_year(city_avg_temp(spark, folder))


def wettest_months_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's three wettest months on record, ties sharing a rank."""
    return views.wettest_months_top3(monthly_precipitation(spark, folder))


# ---- daily grain ---------------------------------------------------------------------------------

def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct days and date span per city."""
    return summaries.ingest_summary(clean(spark, folder))


def duplicate_days_report(spark: SparkSession, folder: str) -> DataFrame:
    """City days with several clean rows: copies, distinct versions, load span."""
    return daily.duplicate_days_report(clean(spark, folder))


def latest_daily_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per city and day, the latest loaded."""
    return latest(spark, folder)


def missing_days_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Expected, observed and missing days per city and year within its span of years."""
    return daily.missing_days_by_year(clean(spark, folder))


def station_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than one day between a city's clean days."""
    return daily.station_gap_report(clean(spark, folder))


def observation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each city day with the time it was current."""
    return history.observation_history(clean(spark, folder))


def late_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load span per city and rows loaded over thirty days after its first load."""
    return daily.late_loaded_rows(clean(spark, folder))


def monthly_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Long-term normals per city and calendar month."""
    return summaries.monthly_climatology(clean(spark, folder))


def daily_temperature_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean temperature minus the city's normal for that calendar month."""
    return daily.daily_temperature_anomaly(clean(spark, folder))


def heat_wave_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive extreme heat days per city."""
    return spells.heat_wave_spells(clean(spark, folder))


def regional_heat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Extreme heat days of cities within 100 km joined into events."""
    return geography.regional_heat_events(spark, clean(spark, folder), catalog(spark, folder), job_dir(spark, "regional_heat_events"))


def neighbour_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each city day's temperature anomaly beside that of its five nearest cities."""
    return geography.neighbour_consistency_check(clean(spark, folder), catalog(spark, folder))


def rainfall_return_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rainfall to expect once in 10, 50 and 100 years, per city."""
    return extremes.rainfall_return_levels(clean(spark, folder))


def local_extreme_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days and nights unusually warm or cold for the city and time of year, per city and year."""
    return extremes.local_extreme_days(history.current_measures(clean(spark, folder), columns=3))


def drought_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized three-month precipitation per city and month, and the months of droughts."""
    return drought.drought_monitor(history.current_measures(clean(spark, folder)))


def climate_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady temperature level per city."""
    return change_points.climate_change_points(daily_temperature_anomaly(spark, folder))


def cold_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive extreme cold days per city."""
    return spells.cold_spells(clean(spark, folder))


def longest_dry_spell(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of dry days per city and year."""
    return spells.longest_dry_spell(clean(spark, folder))


def frost_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Last spring frost, first autumn frost and frost-free days per city and year."""
    return spells.frost_dates(clean(spark, folder))


def growing_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Growing degree days above 10 °C per city and year."""
    return spells.growing_degree_days(latest(spark, folder, ["temp_avg", "year"]))


def diurnal_range_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and largest daily temperature range per city and year."""
    return summaries.diurnal_range_by_year(clean(spark, folder))


def weather_type_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share of each weather label per city."""
    return summaries.weather_type_frequency(clean(spark, folder))


def rain_intensity_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per city, year and daily precipitation class."""
    return summaries.rain_intensity_days(clean(spark, folder))


def rolling_7day_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing mean temperature per city and day."""
    return daily.rolling_7day_mean_temperature(latest(spark, folder, ["temp_avg"]))


def daily_hottest_city(spark: SparkSession, folder: str) -> DataFrame:
    """For each date, the city or cities with the highest maximum temperature."""
    return daily.daily_hottest_city(clean(spark, folder))


def missing_day_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of each city's span, missing days linearly interpolated."""
    return daily.missing_day_interpolation(latest(spark, folder, ["temp_avg"]))


def yearly_temp_records(spark: SparkSession, folder: str) -> DataFrame:
    """Highest maximum and lowest minimum per city and year, with their latest dates."""
    return summaries.yearly_temp_records(clean(spark, folder))


def extreme_days_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Extreme heat, cold and heavy rain rows per city and calendar month."""
    return summaries.extreme_days_by_month(clean(spark, folder))


def monthly_warming_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Slope in °C per year of each calendar month's mean temperature, per city."""
    return summaries.monthly_warming_trend(clean(spark, folder))


def monthly_precipitation_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly precipitation minus the city's normal for that calendar month."""
    return summaries.monthly_precipitation_anomaly(clean(spark, folder))


# ---- sketches, neighbours and models ------------------------------------------------------------------

def approx_temp_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily mean temperature per city."""
    return approx.approx_temp_percentiles(clean(spark, folder))


def approx_distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct observed days per city and year."""
    return approx.approx_distinct_days(clean(spark, folder))


def similar_climate_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's three nearest cities by monthly temperature normals."""
    return similarity.similar_climate_cities(monthly_climatology(spark, folder))


def climate_zone_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Six climate zones of cities by monthly temperature normals (k-means)."""
    return similarity.climate_zone_clusters(monthly_climatology(spark, folder))


def rain_day_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Rain-day probability and prediction for 2025, learned from 2020-2024."""
    return models.rain_day_classifier(clean(spark, folder))


def next_day_temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day mean temperature forecasts for 2025 days with the actual value."""
    return models.next_day_temperature_forecast(latest(spark, folder, ["temp_avg"]))
