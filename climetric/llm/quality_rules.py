"""Quality rules by weak supervision: rules vote or abstain, and a fitted model weighs the votes.

Each rule looks at one measure of a text and votes for it (+1), against it (-1) or not at all (0).
``fit_rule_model`` estimates from the votes alone, by expectation-maximisation, how often each rule
is right on good and on bad texts; a text is kept when its posterior probability of being good is
high enough, so no single rule removes a text on its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.llm.text import let
from climetric.session import shared_dir

SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOLS = r"[#*$%&|<>]"
# frequent function words of English, German, French and Spanish prose
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "der", "die", "und", "das", "von", "mit", "le", "la",
              "les", "des", "et", "que", "de", "el", "los", "las", "en", "un", "para")
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs at least twice in the text.

    ``window`` must be a power of two. Windows are compared by a 64-bit hash, built from the hashes of
    their halves; only a text with a repeated window is sorted.
    """
    def doubled(hashes: Column, width: int) -> Column:
        return let(hashes, lambda hs: F.transform(hs, lambda h, i: F.xxhash64(h, F.get(hs, i + width))))

    halves, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < window:
        halves, width = doubled(halves, width), 2 * width
    hashes = F.slice(halves, F.lit(1), F.size(words) - (window - 1))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))

    def covered(hs: Column) -> Column:
        ordered = F.array_sort(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda o: F.array_sort(F.transform(
            F.filter(o, lambda x, i: same(F.get(o, i - 1), x) | same(F.get(o, i + 1), x)), lambda x: x["i"])))
        # each window adds its words up to the start of the next repeated window
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window)))),
            F.lit(0), lambda a, b: a + b))

    return F.when(F.size(words) < window, 0).otherwise(
        let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), 0).otherwise(covered(hs))))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the measures the rules look at, one row per document; a null text has no words.

    n_words; word_chars: code points in words; n_symbols; n_symbol_groups: runs of symbols; n_dup_lines: lines with a word equal to an
    earlier line; n_repeat_words: words in repeated 8-word windows; n_lines: lines with a word;
    n_stop_words: different function words; n_upper: upper-case letters; n_closed: sentence ends.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    from_words = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(F.array_intersect(w, F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words")))
    from_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return (docs.select("doc_id", from_words.alias("w"), from_lines.alias("l"),
                        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
                        F.regexp_count(text, F.lit(f"{SYMBOLS}+")).alias("n_symbol_groups"),
                        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
                        F.regexp_count(text, F.lit(r"[.!?]")).alias("n_closed"))
            .select("doc_id", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
                "w.n_words", "w.word_chars", "n_symbols", "n_symbol_groups", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines",
                "w.n_stop_words", "n_upper", "n_closed")]))


def _vote(against: Column, favour: Column) -> Column:
    return F.when(against, -1).when(favour, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote as a column over ``text_measures``.

    Rules that only recognise a fault abstain where they see none: most texts, good or bad, lack it.
    """
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    long = F.col("n_words") >= 50
    return {
        "symbols": _vote(per("n_symbols", "n_words") > 0.3, per("n_symbols", "n_words") < 0.05),
        "symbol_groups": _vote(per("n_symbol_groups", "n_words") > 0.15, per("n_symbol_groups", "n_words") < 0.02),
        "stop_words": _vote(long & (F.col("n_stop_words") < 2), F.col("n_stop_words") >= 4),
        "word_length": _vote(~per("word_chars", "n_words").between(3, 10), F.lit(False)),
        "repeated_lines": _vote(per("n_dup_lines", "n_lines") > 0.3, F.lit(False)),
        "repeated_words": _vote(per("n_repeat_words", "n_words") > 0.2, F.lit(False)),
        "capitals": _vote(per("n_upper", "word_chars") > 0.3, F.lit(False)),
        "sentences": _vote(long & (per("n_words", "n_closed") > 100), F.lit(False)),
    }


@dataclass(frozen=True)
class RuleModel:
    """The share of good texts and, per rule, how often its vote is right on good and on bad texts."""

    prior: float
    right_on_good: dict[str, float]
    right_on_bad: dict[str, float]

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability of being good, given the votes; abstaining says nothing."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, vote in votes.items():
            good, bad = self.right_on_good[name], self.right_on_bad[name]
            odds = odds + F.when(vote > 0, math.log(good / (1 - bad))).when(
                vote < 0, math.log((1 - good) / bad)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rule_model(votes: DataFrame, rules: list[str], rounds: int = 200, tolerance: float = 1e-7) -> RuleModel:
    """Estimate the rules' accuracies by expectation-maximisation over all rows of ``votes``.

    Rows enter as counts of equal vote patterns, of which there are at most 3 to the number of
    rules, however many documents there are. It stops once no estimate moves by ``tolerance``.
    A rule counts as right more often than not: estimates stay within 0.5 to 0.98 (the share of good
    texts within 0.02 to 0.98). Without rows the starting values remain.
    """
    patterns = [(tuple(r[n] for n in rules), r["count"]) for r in votes.groupBy(*rules).count().collect()]
    patterns.sort()
    # to start with, most texts are good and rules are more often right than wrong
    prior, good, bad = 0.8, [0.8] * len(rules), [0.7] * len(rules)
    clamp = lambda x, least=0.5: min(0.98, max(least, x))
    for _ in range(rounds if patterns else 0):
        weight, total = 0.0, 0
        hits = [[0.0, 0.0, 0.0, 0.0] for _ in rules]  # right and cast votes on good, then on bad
        for pattern, n in patterns:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(g / (1 - b)) if v > 0 else math.log((1 - g) / b) for v, g, b in zip(pattern, good, bad) if v)
            p = 1 / (1 + math.exp(-odds))
            weight, total = weight + n * p, total + n
            for h, v in zip(hits, pattern):
                if v:
                    h[0] += n * p * (v > 0)
                    h[1] += n * p
                    h[2] += n * (1 - p) * (v < 0)
                    h[3] += n * (1 - p)
        # one made-up right vote in two keeps a rule that never votes at an even chance
        new = (clamp(weight / total, 0.02), [clamp((h[0] + 1) / (h[1] + 2)) for h in hits],
               [clamp((h[2] + 1) / (h[3] + 2)) for h in hits])
        moved = max(abs(a - b) for a, b in zip([prior, *good, *bad], [new[0], *new[1], *new[2]]))
        prior, good, bad = new
        if moved < tolerance:
            break
    return RuleModel(prior, dict(zip(rules, good)), dict(zip(rules, bad)))


def judge_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """One row per document with its measures, posterior probability and verdict.

    Args:
        docs: ``doc_id, text``; other columns are ignored. A null or empty text has no words and
            fails the base rule. Repeated rows are judged each on its own.
        min_probability: keep a text from this posterior probability of being good on.

    Returns:
        doc_id, the measures, base_failed (fewer than 20 words, or over 30 % of words in repeated
        windows), kept and quality_probability.
    """
    shared_dir(docs.sparkSession)
    measured = text_measures(docs).checkpoint()  # narrow rows, read for the fit and for the verdict
    votes = rule_votes()
    failed = (F.col("n_words") < MIN_WORDS) | \
        (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # the votes decide about texts that pass the base rule, so they are weighed on those
    model = fit_rule_model(measured.where(~failed).select(*[v.alias(n) for n, v in votes.items()]), list(votes))
    return (measured.withColumn("base_failed", failed)
            .withColumn("quality_probability", model.probability(votes))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("quality_probability") >= min_probability)).alias("kept"),
                    "quality_probability"))
