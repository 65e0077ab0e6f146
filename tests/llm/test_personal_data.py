"""Spans and replacements against Python's re, and surrogates in hard cases. All people and addresses are made up for the test."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from climetric.llm import pii_surrogates
from climetric.llm.text import replace_spans, spans


def _replaced(spark, rows, pattern):
    found = spans(F.col("text"), 0, "k", pattern)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, text string").withColumn("found", found)
    return {r["i"]: r for r in docs.select("i", "found", replace_spans(F.col("text"), F.col("found"), lambda s: F.concat(F.lit("<"), s["value"], F.lit(">"))).alias("new")).collect()}


def test_spans_equal_those_of_re(spark):
    rng = random.Random(1)
    rows = ["".join(rng.choice(["a1", "b22", "🙂", "é", " ", "\n", "7"]) for _ in range(n)) for n in [0, 1, 5, 40, 300, 700, 9000] * 3]
    for i, r in _replaced(spark, rows, "([ab][0-9]+)").items():
        assert [(s["start"], s["end"], s["value"]) for s in r["found"]] == [(*m.span(), m[0]) for m in re.finditer("[ab][0-9]+", rows[i])]
        assert r["new"] == re.sub("([ab][0-9]+)", r"<\1>", rows[i])


def test_many_matches_in_one_text_take_seconds(spark):
    text = " ".join(f"word a{i}" for i in range(40_000))
    started = time.time()
    row = _replaced(spark, [text], "([ab][0-9]+)")[0]
    assert len(row["found"]) == 40_000 and row["new"] == re.sub("(a[0-9]+)", r"<\1>", text)
    assert time.time() - started < 30


def _surrogates(spark, rows, key="key"):
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(rows)], "doc_id long, text string, n_entities int")
    got = pii_surrogates.replace_personal_data(docs, key)
    assert got.columns == ["doc_id", "text", "n_entities"]
    return [r["text"] for r in got.orderBy("doc_id").collect()]


def test_addresses_with_few_forms_get_surrogates(spark):
    one, two = _surrogates(spark, ["write to _@-.com", " ".join(f"{c}@a.de" for c in "abcdefghijklmnopqrstuvwxyz0123456789")])
    assert "_@-.com" not in one and "@" in one
    assert len(set(two.split())) == 36 and not {f"{c}@a.de" for c in "abcxyz"} & set(two.split())


def test_ordinary_words_stay(spark):
    rows = ["Sr Software Engineer wanted. Software matters", "Sr. Data Analyst", "Mrs May came in May 2020, on 3 May; May left", "Sr García llegó"]
    jobs, analyst, may, garcia = _surrogates(spark, rows)
    assert jobs == rows[0] and analyst == rows[1] and "García" not in garcia
    assert "in May 2020, on 3 May;" in may and "Mrs May" not in may and "May left" not in may


def test_names_keep_their_script(spark):
    name = _surrogates(spark, ["Dr. Νίκος Παππάς"])[0].split()
    assert name[0] == "Dr." and all(re.fullmatch(r"[Ͱ-Ͽ]+", w) for w in name[1:]) and "Παππάς" not in name


def test_entities_never_share_a_surrogate(spark):
    # few forms, so that many candidates collide
    values = [f"{i:02d}@x.de" for i in range(100)]
    folder = pii_surrogates.job_dir(spark, "surrogates")
    assigned = pii_surrogates.assign_surrogates(spark.createDataFrame([("email", v) for v in values], "kind string, value string"), "key", folder).collect()
    new = [r["surrogate"] for r in assigned]
    assert len(assigned) == len(set(new)) == 100 and not set(new) & set(values)
