"""Tables that runs extend or refresh: nothing twice, nothing lost, untouched files stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from climetric.operators import day_masks, history, quality
from climetric.plans import catch_up, jobs, refresh, sketches
from climetric.session import job_dir
from climetric.sources import parts
from tests.compare import normalized
from tests.helpers import raw_rows


def _at(day):
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def test_parts_are_replaced_alone(spark):
    location, schema = job_dir(spark, "parts"), "k long, year int"
    rows = lambda *r: spark.createDataFrame(r, schema)
    assert parts.write_parts(spark, rows((1, 2020), (2, 2021), (3, None)), location, F.col("year")) == ["2020", "2021", "none"]
    before = parts.part_paths(spark, location)
    parts.write_parts(spark, rows((4, 2021)), location, F.col("year"))
    after = parts.part_paths(spark, location)
    assert {p for p in after if after[p] != before[p]} == {"2021"}
    assert sorted(r["k"] for r in parts.read_parts(spark, location, schema).collect()) == [1, 3, 4]
    assert [r["k"] for r in parts.read_parts(spark, location, schema, ["none"]).collect()] == [3]
    assert parts.write_parts(spark, rows(), location, F.col("year")) == [] and parts.part_paths(spark, location) == after


def test_catch_up_in_steps_equals_one_go(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw, landed, catalog = f"{folder}/raw_observations.parquet", jobs.payloads(spark, folder), jobs.catalog(spark, folder)
    whole, stepwise = (f"{job_dir(spark, 'catch_up')}/{n}" for n in "ab")
    report = catch_up.catch_up_collection_runs(spark, raw, landed, catalog, whole).collect()
    for most in (1, 4, None):
        steps = catch_up.catch_up_collection_runs(spark, raw, landed, catalog, stepwise, most).collect()
    assert normalized(steps) == normalized(report) and len({r["city"] for r in report}) == len(report) > 0
    again = catch_up.catch_up_collection_runs(spark, raw, landed, catalog, whole)
    assert normalized(again.collect()) == normalized(report)
    table = catch_up.read_raw_table(spark, whole)
    assert table.count() == jobs.raw(spark, folder).count() + sum(r["rows_added"] for r in report)
    assert normalized(table.collect()) == normalized(catch_up.read_raw_table(spark, stepwise).collect())


def test_refresh_rewrites_only_touched_years(spark):
    rows = [{"date": "2020-05-01", "temp_avg": "10.0"}, {"date": "2021-05-01", "temp_avg": "12.0"},
            {"date": "2021-05-02", "temp_avg": "14.0", "loaded_at": _at(20)}, {"date": "2022-05-02", "temp_avg": "9.0", "loaded_at": _at(20)}]
    clean, location = quality.clean_observations(raw_rows(spark, rows, _at(1))), f"{job_dir(spark, 'refresh')}/published"
    late = F.col("loaded_at") > F.lit(_at(10))
    refresh.publish_years(spark, clean.where(~late), location)
    before = parts.part_paths(spark, location)
    changed = {(r["result"], r["year"], r["measure"]): (r["old_value"], r["new_value"])
               for r in refresh.refresh_published_results(spark, clean, late, location).collect()}
    after = parts.part_paths(spark, location)
    assert {y for y in after if after[y] != before.get(y)} == {"2021", "2022"}
    assert changed["city_avg_temp", 2021, "avg_temp"] == (12.0, 13.0) and changed["city_avg_temp", 2022, "avg_temp"] == (None, 9.0)
    assert not [k for k in changed if k[1] == 2020]
    assert normalized(refresh.read_years(spark, location).collect()) == normalized(clean.collect())
    assert refresh.refresh_published_results(spark, clean, F.lit(False), location).count() == 0
    assert parts.part_paths(spark, location) == after


def test_history_spans_and_as_of(spark):
    values = ["1.0", "1.0", "2.0", "1.0"]
    rows = [{"temp_avg": v, "loaded_at": _at(d)} for d, v in enumerate(values, 1)] + [{"temp_avg": "0.5", "loaded_at": _at(3)}] * 2
    rows += [{"city": "B", "temp_max": None}, {"date": None}]
    versions = history.observation_history(quality.clean_observations(raw_rows(spark, rows)))
    got = [(r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["temp_avg"]) for r in versions.where("city = 'A'").orderBy("version").collect()]
    assert got == [(1, 1, 3, 1.0), (2, 3, 4, 2.0), (3, 4, None, 1.0)]
    assert [r["temp_avg"] for r in history.as_of(versions, _at(3)).where("city = 'A'").collect()] == [2.0]
    assert history.as_of(versions, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)).count() == 0


def test_history_ends_with_the_latest_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    now = jobs.observation_history(spark, folder).where("valid_to IS NULL").select("city", "date", "temp_avg")
    latest = jobs.latest_daily_observations(spark, folder).where("date IS NOT NULL").select("city", "date", "temp_avg")
    assert normalized(now.collect()) == normalized(latest.collect())


def test_day_masks_count_exactly_and_renew_few_months(spark, data_dir):
    clean, location = jobs.clean(spark, f"{data_dir}/odd").where("date IS NOT NULL").cache(), f"{job_dir(spark, 'masks')}/masks"
    late = F.expr("city < '源' AND year(date) = 2021 AND month(date) = 3")
    sketches.store_day_masks(spark, clean.where(~late), location)
    assert sketches.store_day_masks(spark, clean.where(late), location) == ["2021-03"]
    got = {tuple(r) for r in day_masks.distinct_days(sketches.read_day_masks(spark, location)).collect()}
    days = {(r["city"], r["date"]) for r in clean.select("city", "date").distinct().collect()}
    expected = {}
    for city, day in days:
        for key in ((city, None, None), (city, day.year, None), (None, day.year, day.month), (None, day.year, None), (None, None, None)):
            expected.setdefault(key, set()).add(day)
    assert got == {(*k, len(v)) for k, v in expected.items()}
