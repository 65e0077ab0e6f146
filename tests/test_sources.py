"""Round trips through the file formats, versioned datasets, result tables and the whole run."""

from __future__ import annotations

import pytest

from climetric.operators import quality
from climetric.plans import analyses, bundle, jobs
from climetric.schemas import RESULT_SCHEMAS
from climetric.session import job_dir
from climetric.sources import  tables
from tests.helpers import golden_raw


def test_missing_raw_csv_is_empty(spark):
    assert tables.read_raw_csv(spark, f"{job_dir(spark, 'csv-test')}/nothing.csv").count() == 0


def test_raw_csv_fields_are_taken_by_name(spark):
    path = f"{job_dir(spark, 'csv-test')}/reordered"
    spark.createDataFrame([("21.5", "A", "2024-05-01")], "temp_avg string, city string, date string").write.csv(path, header=True)
    row = tables.read_raw_csv(spark, path).first()
    assert (row["city"], row["date"], row["temp_avg"], row["humidity"]) == ("A", "2024-05-01", "21.5", None)


def test_bundle_serves_one_or_all(spark):
    results, rollup = analyses.compute_all(quality.clean_observations(golden_raw(spark)))
    everything = bundle.result_bundle(results)
    assert {r["dataset"] for r in everything.select("dataset").distinct().collect()} == set(bundle.BUNDLE_NAMES)
    one = bundle.result_bundle(results, "cities").collect()
    assert [r["record"] for r in one] == ['{"city":"A"}', '{"city":"B"}']
    assert bundle.result_bundle(results, "nope").count() == 0
    rollup.unpersist()


def test_end_to_end_run(spark, data_dir):
    stages = {r["stage"]: r for r in jobs.end_to_end_run(spark, f"{data_dir}/sf0.001").collect()}
    assert [stages[s]["status"] for s in ("collect", "clean", "publish", "analyse", "store")] == ["ok"] * 5
    collected = spark.read.parquet(stages["collect"]["detail"])
    assert stages["collect"]["rows"] == collected.count() >= jobs.raw(spark, f"{data_dir}/sf0.001").count()
    assert stages["publish"]["rows"] == quality.cleaning_report(collected).first()["kept_rows"]


def test_saved_results_have_declared_schemas():
    for ddl in RESULT_SCHEMAS.values():
        assert ddl.startswith("city STRING")
