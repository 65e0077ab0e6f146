"""Streaming jobs on small landed batches, stopped and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt

from climetric.operators import daily, quality, summaries
from climetric.session import job_dir
from climetric.streaming import jobs as streams
from tests.compare import assert_same
from tests.helpers import raw_rows


def _t(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def _batches(spark):
    """Three made-up landed batches; the last holds a late row for an old month and a revised day."""
    b1 = raw_rows(spark, [{"date": "2020-01-01", "precipitation": "1.0"}, {"date": "2020-01-02", "humidity": "x"},
                          {"date": "2020-01-02", "precipitation": "2.5"}], loaded_at=_t(1))
    b2 = raw_rows(spark, [{"date": "2020-02-01", "precipitation": "0.4"}, {"city": "B", "date": "2020-02-01"},
                          {"date": "2020-02-01", "precipitation": "0.4"}], loaded_at=_t(2))
    b3 = raw_rows(spark, [{"date": "2020-01-03", "precipitation": "7.0"},
                          {"date": "2020-01-01", "precipitation": "1.5", "temp_avg": "11.0"}], loaded_at=_t(3))
    return [b1, b2, b3]


def _land(batch, landing):
    batch.coalesce(1).write.mode("append").parquet(landing)


def _run(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def test_clean_stream_restarts_without_loss_or_repeats(spark):
    base = job_dir(spark, "stream-test")
    batches = _batches(spark)
    start = lambda: streams.start_clean_streams(spark, f"{base}/landing", f"{base}/clean", f"{base}/quarantine",
                                                f"{base}/checkpoint", files_per_batch=1)
    _land(batches[0], f"{base}/landing")
    _run(start())
    for b in batches[1:]:
        _land(b, f"{base}/landing")
    _run(start())
    _run(start())  # nothing new: a restart adds nothing
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert_same(spark.read.parquet(f"{base}/clean").collect(), quality.clean_observations(everything).collect())
    assert_same(spark.read.parquet(f"{base}/quarantine").collect(),
                quality.quarantine_invalid_rows(everything).collect())


def test_monthly_totals_take_late_rows(spark):
    base = job_dir(spark, "stream-test")
    batches = _batches(spark)
    start = lambda: [streams.start_monthly_precipitation_stream(
        spark, f"{base}/landing", f"{base}/changes", f"{base}/checkpoint", files_per_batch=1)]
    for b in batches[:2]:
        _land(b, f"{base}/landing")
    _run(start())
    _land(batches[2], f"{base}/landing")
    _run(start())
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    expected = summaries.monthly_precipitation(quality.clean_observations(everything))
    got = streams.read_monthly_precipitation(spark, f"{base}/changes")
    assert_same(got.collect(), expected.collect())
    assert dict(((r["city"], r["month"]), r["precipitation"]) for r in got.collect())[("A", 1)] == 12.0


def test_latest_daily_merge(spark):
    base = job_dir(spark, "stream-test")
    batches = _batches(spark)
    start = lambda: [streams.start_latest_daily_stream(
        spark, f"{base}/landing", f"{base}/changes", f"{base}/checkpoint", files_per_batch=1)]
    _land(batches[0], f"{base}/landing")
    _run(start())
    for b in batches[1:]:
        _land(b, f"{base}/landing")
    _run(start())
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    expected = daily.latest_daily_observations(quality.clean_observations(everything))
    got = streams.read_latest_daily(spark, f"{base}/changes")
    assert_same(got.collect(), expected.collect())
    revised = [r for r in got.collect() if r["city"] == "A" and r["date"] == dt.date(2020, 1, 1)]
    assert revised[0]["temp_avg"] == 11.0


def test_latest_daily_merge_into_target(spark):
    base = job_dir(spark, "stream-test")
    batches = _batches(spark)
    start = lambda: [streams.start_latest_daily_merge_stream(
        spark, f"{base}/landing", f"{base}/target", f"{base}/checkpoint", files_per_batch=1)]
    _land(batches[0], f"{base}/landing")
    _run(start())
    for b in batches[1:]:
        _land(b, f"{base}/landing")
    _run(start())
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    expected = daily.latest_daily_observations(quality.clean_observations(everything))
    assert_same(streams.read_latest_target(spark, f"{base}/target").collect(), expected.collect())


def test_merge_is_idempotent(spark):
    clean = quality.clean_observations(_batches(spark)[0])
    once = streams.merge_latest(clean.limit(0), daily.latest_daily_observations(clean))
    twice = streams.merge_latest(once, daily.latest_daily_observations(clean))
    assert_same(once.collect(), twice.collect())


def test_a_batch_rewrites_only_its_months(spark):
    from climetric.session import job_dir
    from climetric.sources.parts import part_paths
    from climetric.streaming import jobs as streams
    from tests.helpers import raw_rows

    base, seen = job_dir(spark, "months"), []
    for rows in ([{"date": "2020-01-05"}, {"date": "2020-02-05"}, {"date": None}], [{"date": "2020-02-05", "temp_avg": "11.0"}, {"date": "2020-02-06"}]):
        raw_rows(spark, rows).write.mode("append").parquet(f"{base}/landing")
        streams.start_latest_daily_merge_stream(spark, f"{base}/landing", f"{base}/target", f"{base}/checkpoint").awaitTermination()
        seen.append(part_paths(spark, f"{base}/target"))
    assert {m for m in seen[1] if seen[1][m] != seen[0].get(m)} == {"2020-02"} and len(seen[1]) == 3
    got = {str(r["date"]): r["temp_avg"] for r in streams.read_latest_target(spark, f"{base}/target").collect()}
    assert got == {"2020-01-05": 10.0, "2020-02-05": 11.0, "2020-02-06": 10.0, "None": 10.0}
