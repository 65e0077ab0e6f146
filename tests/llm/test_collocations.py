"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from climetric.llm.collocations import find_collocations


def plain(rows, least, covered, top):
    times, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                times.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in times.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


def test_equals_a_plain_count_of_all_phrases(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "über", "ÜBER", "a b", "x", "new", "york", "city", "日本"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"])
                                                     for _ in range(rng.randint(0, 80)))) for _ in range(150)]
    rows += [("en", None), (None, ""), ("fr", " \t.,"), ("es", "one two"), ("en", "new york city " * 40)] + rows[:20]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, phrase string").repartition(3)
    for least, top in ((5, 2000), (12, 7)):
        got = {tuple(r) for r in find_collocations(docs, least=least, top=top).collect()}
        assert got == plain(rows, least, 80, top) and got


def test_without_frequent_phrases(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert find_collocations(spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")).count() == 0


def test_few_hashed_counters_change_nothing(spark):
    from climetric.llm.collocations import count_phrases

    docs = spark.createDataFrame([("en", f"w{i % 7} w{i % 3} w{i % 5} v{i}") for i in range(300)], "lang string, text string")
    assert sorted(count_phrases(docs, 10, bits=8).collect()) == sorted(count_phrases(docs, 10).collect())


def test_windows_end_where_longer_phrases_become_rare(spark):
    from climetric.llm.collocations import _frequent, _windows

    # every pair of these made-up words is frequent, hardly any three of them are
    rng = random.Random(3)
    texts = spark.createDataFrame([("en", " ".join(rng.choice("abcdefghijklmnop") for _ in range(10_000)) + ". x y z" * 40)], "lang string, text string")
    short = _frequent(texts, 16, 30)
    found = texts.mapInArrow(_windows(short, _frequent(texts, 16, 30, short), 16), "lang string, w1 string, w2 string, w3 string, w4 string, times long")
    assert {(r["w1"], r["w2"], r["w3"]) for r in found.where("w3 != ''").collect()} == {("x", "y", "z")}
