"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from climetric.llm import hard_negatives
from climetric.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain(rows, every):
    kept = {}
    for i, label, v, _ in rows:
        if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            kept[i] = (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int))
    out = set()
    for a, (label, v) in kept.items():
        if a % every:
            continue
        scored = sorted((-int(v @ w), i, other) for i, (other, w) in kept.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)}
    return out


def test_equals_scores_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 20))
    vectors[50:90] = vectors[50]  # equal vectors, so equal scores
    rows = [(i, int(rng.integers(3)), v.tolist(), "other") for i, v in enumerate(vectors)]
    rows += [(400, None, rows[0][2], ""), (410, 1, None, ""), (420, 1, [None] * 20, ""), (430, 1, [float("nan")] * 20, ""),
             (440, 2, [float("inf")] * 20, ""), (450, 1, [0.0] * 20, "")] + rows[:5]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    expected = plain(rows, 10)
    assert {tuple(r) for r in found.collect()} == expected and expected
    monkeypatch.setattr(hard_negatives, "BLOCK", 30)  # many cells
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == expected


def test_intervals_hold_the_inner_product():
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * rng.standard_normal((300, 128)) * rng.exponential(1, (300, 1))).astype(np.int64)
    codes, alignments, left = hard_negatives.code_vectors(vectors.astype(float), hard_negatives.rotations(128))
    import pandas as pd
    pack = lambda rows: [r.tobytes() for r in rows]
    cell = hard_negatives._Cell(pd.DataFrame({"vec_id": range(300), "label": 0, "vector": pack(vectors), "codes": pack(codes),
                                              "alignments": pack(alignments), "left": left}))
    least, most = cell.intervals(vectors[:50].astype(float))
    exact = vectors[:50] @ vectors.T
    assert (least <= exact).all() and (exact <= most).all()
    sizes = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    assert ((most - least) / sizes[:50, None] / sizes).mean() < 0.4  # narrow enough to leave most rows out


def test_tables_without_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(i, 1, [1.0, float(i)], "") for i in range(30)], SCHEMA)
    assert mine_hard_negatives(one, F.col("vec_id") % 10 == 0).count() == 0
