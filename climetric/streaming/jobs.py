"""Structured Streaming versions of collection, validation, monthly totals and the latest-day table.

Sources are folders where Parquet files of payloads or raw rows land. Progress
and aggregation state live in the checkpoint folder, so a stopped query resumes
where it stopped: the file sinks are exactly-once through their commit log, and
the foreachBatch sinks append a change log tagged with the batch id that readers
resolve per key, so a replayed batch cannot change the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climetric.functions.numbers import from_tenths, tenths
from climetric.operators.daily import LATEST_TIE_ORDER, latest_daily_observations
from climetric.operators.ingest import collect_daily_observations
from climetric.operators.quality import clean_observations, quarantine_invalid_rows
from climetric.operators.spells import heat_runs, merge_runs
from climetric.schemas import OBSERVATION_COLUMNS, PAYLOAD_SCHEMA, RAW_SCHEMA
from climetric.sources.parts import NONE, read_parts, write_parts


def _source(spark: SparkSession, landing: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


# ---- payloads to daily rows ----------------------------------------------------------------------

def start_payload_stream(spark: SparkSession, landing: str, catalog: DataFrame, sink: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Normalize landing payloads into daily rows appended to the Parquet table at ``sink``."""
    rows = collect_daily_observations(_source(spark, landing, PAYLOAD_SCHEMA, files_per_batch), catalog)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(sink)


# ---- raw rows to clean and quarantined rows ------------------------------------------------------

def start_clean_streams(spark: SparkSession, landing: str, clean_sink: str, quarantine_sink: str,
                        checkpoint_root: str, files_per_batch: int | None = None, available_now: bool = True
                        ) -> list[StreamingQuery]:
    """Two exactly-once file-sink queries: clean rows to ``clean_sink``, removed rows with reasons to
    ``quarantine_sink``."""
    queries = []
    for name, transform, sink in (("clean", clean_observations, clean_sink),
                                  ("quarantine", quarantine_invalid_rows, quarantine_sink)):
        rows = transform(_source(spark, landing, RAW_SCHEMA, files_per_batch))
        writer = rows.writeStream.format("parquet").outputMode("append") \
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
        queries.append(_trigger(writer, available_now).start(sink))
    return queries


# ---- monthly precipitation totals ------------------------------------------------------------------

MONTH_KEY = ["city", "year", "month"]


def start_monthly_precipitation_stream(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                                       files_per_batch: int | None = None, available_now: bool = True
                                       ) -> StreamingQuery:
    """Running exact totals per city, year and month, kept in streaming state (no watermark, so a late
    row updates its month however old). Each batch appends the updated totals to ``changes``."""
    clean = clean_observations(_source(spark, landing, RAW_SCHEMA, files_per_batch))
    totals = clean.groupBy(*MONTH_KEY).agg(F.sum(tenths(F.col("precipitation"))).alias("_t"))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.select(*MONTH_KEY, from_tenths("_t").alias("precipitation"),
                     F.lit(batch_id).cast("long").alias("batch_id")).write.mode("append").parquet(changes)

    writer = totals.writeStream.outputMode("update").foreachBatch(append_changes) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_monthly_precipitation(spark: SparkSession, changes: str) -> DataFrame:
    """Current totals: the value from the latest batch that updated each month."""
    log = spark.read.schema("city STRING, year INT, month INT, precipitation DOUBLE, batch_id BIGINT") \
        .parquet(changes)
    return log.groupBy(*MONTH_KEY).agg(F.max_by("precipitation", "batch_id").alias("precipitation"))


# ---- latest clean row per city and day -----------------------------------------------------------------

_LATEST_SCHEMA = ", ".join(
    [f"{c} {t}" for c, t in zip(
        OBSERVATION_COLUMNS,
        ["STRING", "DATE", "INT", "INT", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "STRING",
         "DOUBLE", "STRING", "DOUBLE", "DOUBLE"])]
    + ["loaded_at TIMESTAMP", "batch_id BIGINT"])
_CITY_GROUPS = 4
_TARGET_SCHEMA = _LATEST_SCHEMA.removesuffix(", batch_id BIGINT")


def start_latest_daily_stream(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge each batch's clean rows into the latest-row-per-city-day table kept at ``changes``.

    Each batch contributes its own latest row per city and day; ``read_latest_daily`` resolves the
    table, where an arriving row replaces the stored one when its loaded_at is greater or equal.
    """
    clean = clean_observations(_source(spark, landing, RAW_SCHEMA, files_per_batch))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        latest_daily_observations(batch).withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(changes)

    writer = clean.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_latest_daily(spark: SparkSession, changes: str) -> DataFrame:
    """The merged table: per city and day, the row with the greatest loaded_at, later batches winning ties."""
    log = spark.read.schema(_LATEST_SCHEMA).parquet(changes)
    rest = LATEST_TIE_ORDER
    best = F.max(F.struct("loaded_at", "batch_id", *rest)).alias("_b")
    return log.groupBy("city", "date").agg(best).select(
        "city", "date", *[F.col(f"_b.{c}").alias(c) for c in rest], F.col("_b.loaded_at").alias("loaded_at")
    ).select(*OBSERVATION_COLUMNS, "loaded_at")


def merge_latest(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """One row per city and day: an arriving row replaces the stored one when its loaded_at is greater
    or equal; otherwise the stored row stays. Both inputs hold observation columns and loaded_at.

    Rows are dealt by month and a few groups of cities, so that a table kept in monthly parts gets few files.
    """
    rest = LATEST_TIE_ORDER
    cols = OBSERVATION_COLUMNS + ["loaded_at"]
    both = stored.select(*cols, F.lit(0).alias("_arriving")).unionByName(
        arriving.select(*cols, F.lit(1).alias("_arriving")))
    best = F.max(F.struct("loaded_at", "_arriving", *rest)).alias("_b")
    dealt = both.withColumns({"_month": F.trunc("date", "month"), "_group": F.pmod(F.hash("city"), F.lit(_CITY_GROUPS))})
    return dealt.repartition("_month", "_group").groupBy("_month", "_group", "city", "date").agg(best).select(
        "city", "date", *[F.col(f"_b.{c}").alias(c) for c in rest], F.col("_b.loaded_at").alias("loaded_at")
    ).select(*cols)


def start_latest_daily_merge_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                                    files_per_batch: int | None = None, available_now: bool = True
                                    ) -> StreamingQuery:
    """Merge each batch's clean rows into the latest-row table at ``target``, which is kept in monthly parts.

    A batch reads and rewrites only the months that its rows fall in (see ``sources.parts``) and commits
    them together, so readers never see a half-merged table, and replaying a batch after a restart
    yields the same table.
    """
    clean = clean_observations(_source(spark, landing, RAW_SCHEMA, files_per_batch))
    month = F.date_format("date", "yyyy-MM")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        months = [r[0] for r in batch.select(F.coalesce(month, F.lit(NONE))).distinct().collect()]
        if months:
            write_parts(spark, merge_latest(read_parts(spark, target, _TARGET_SCHEMA, months), batch), target, month)

    writer = clean.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_latest_target(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of the merged latest-row table."""
    return read_parts(spark, target, _TARGET_SCHEMA)


# ---- heat wave spells ------------------------------------------------------------------------------------

_RUNS_SCHEMA = "city STRING, start_date DATE, end_date DATE, peak_temp DOUBLE"
_RUN_PARTS = 64


def start_heat_spell_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep every run of hot days at ``target``, single days included, so that late days can start, lengthen or join spells.

    The table's parts hold cities by hash. A batch joins its hot days with the stored runs of the parts it
    touches and replaces these together. Joining the same days again changes nothing, so a batch
    replayed after a restart does no harm.
    """
    # a batch's columns are all computed, so only those that spells need are passed on
    clean = clean_observations(_source(spark, landing, RAW_SCHEMA, files_per_batch)).select("city", "date", "temp_max")
    part = F.pmod(F.xxhash64("city"), F.lit(_RUN_PARTS)).cast("string")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        arriving = heat_runs(batch).select("city", "start_date", "end_date", "peak_temp").persist()
        try:
            touched = [r[0] for r in arriving.select(part).distinct().collect()]
            if touched:
                write_parts(spark, merge_runs(read_parts(spark, target, _RUNS_SCHEMA, touched).unionByName(arriving)), target, part)
        finally:
            arriving.unpersist()

    writer = clean.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_heat_spells(spark: SparkSession, target: str, min_days: int = 3) -> DataFrame:
    """Current spells: the stored runs of at least ``min_days`` days."""
    days = F.datediff("end_date", "start_date") + 1
    return (read_parts(spark, target, _RUNS_SCHEMA).withColumn("days", days).where(F.col("days") >= min_days)
            .select("city", "start_date", "end_date", "days", "peak_temp"))
