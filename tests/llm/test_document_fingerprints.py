"""Fingerprints: signatures by hand, overlap against sets, and equal texts."""

from __future__ import annotations

import base64
import random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from climetric.llm.document_fingerprints import fingerprint, likeness, overlap, signatures, similar_fingerprints


def test_signatures_are_anchors_with_the_next_content_words():
    text = "The QUICK and fox, jumps over the lazy dog"
    chains = {"the quick fox", "and fox jumps", "the lazy dog"}
    assert set(signatures(text, anchors={"the", "and"}).tolist()) == {crc32(c.encode()) for c in chains}


def test_overlap_equals_that_of_sets():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ({rng.randrange(40) for _ in range(rng.randrange(30))} for _ in range(2))
        plain = len(a & b) / len(a | b) if a | b else 1.0
        assert overlap(np.array(sorted(a), np.uint32), np.array(sorted(b), np.uint32)) == plain


def test_likeness_of_columns(spark):
    story = " ".join(f"the w{i} v{i}" for i in range(60))
    edited = " ".join(f"the w{i} v{i}" for i in range(40)) + " of things"
    rows = [(story, story, "x"), (story, edited, "x"), (story, None, "x"), (None, "", "x"), ("no anchor", "no anchor", "x"), ("🙂", " ", "x")]
    docs = spark.createDataFrame(rows, "a string, b string, fingerprint string")
    same, near, none, empty, plain, odd = [r[0] for r in docs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert same == empty == plain == odd == 1.0 and none == 0.0 and 0.6 < near < 0.75


def test_similar_fingerprints_equal_brute_force(spark):
    rng = random.Random(6)
    bases = [rng.sample(range(1 << 32), rng.choice([1, 2, 5, 9, 30, 80])) for _ in range(25)]
    sets = {}
    for doc in range(400):
        base = bases[rng.randrange(25) if doc % 3 else 4]  # a third of all is of one group
        changed = rng.randrange(1 + len(base) // 4)
        sets[doc] = frozenset(base[changed:] + rng.sample(range(1 << 32), rng.randrange(changed + 1)))
    pack = lambda s: base64.b64encode(np.array(sorted(s), np.uint32).tobytes()).decode()
    rows = [(doc, pack(s), 1) for doc, s in sets.items()] + [(1000, "", 1), (1001, "", 1), (1002, None, 1)]
    expected = {doc: doc for doc in [*sets, 1000, 1001, 1002]}
    for a in sets:
        for b in range(a):
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = {doc: low if c == high else c for doc, c in expected.items()}
    docs = spark.createDataFrame(rows, "doc_id long, fingerprint string, place int")
    for most in (7, 1000):
        assert {r["doc_id"]: r["class_id"] for r in similar_fingerprints(docs, most=most).collect()} == expected
    assert similar_fingerprints(docs.where("doc_id < 0")).count() == 0
