"""Secret scans: credentials by pattern, and random-looking strings by two character Markov models.

Patterns find assignments (``password = ...``), access key ids and long hexadecimal strings. For
strings that no pattern covers, one Markov model of characters is trained on random strings and one
on ordinary words and identifiers; a string whose log-likelihood ratio favours the random model is a secret too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.llm.text import let, replace_spans, spans

# kind -> pattern and the least length of its (first) group, in the order in which ties are listed
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    # the longest run of hexadecimal digits; shorter ones can't match, so most text is skipped
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
CANDIDATE = r"((?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,})"
CODES = 128  # candidates are ASCII


def random_strings(spark, n: int) -> DataFrame:
    """``n`` random strings as secrets are written: hexadecimal, base64 and upper-case codes."""
    seed = F.sha2(F.concat(F.lit("random string "), F.col("id").cast("string")), 256)
    return spark.range(n).select(F.when(F.col("id") % 3 == 0, F.substring(seed, 1, 40)).when(
        F.col("id") % 3 == 1, F.base64(F.unhex(seed))).otherwise(
        F.substring(F.upper(F.translate(F.base64(F.unhex(seed)), "+/=", "")), 1, 20)).alias("value"))


def ordinary_identifiers(spark, n: int) -> DataFrame:
    """``n`` identifiers with digits as ordinary texts have them: times, order and serial numbers,
    paths, builds and versions."""
    pick = lambda k, most: F.pmod(F.xxhash64("id", F.lit(k)), F.lit(most))
    word = lambda k, *words: F.get(F.array(*map(F.lit, words)), pick(k, len(words)).cast("int"))
    day = F.date_add(F.lit("1990-01-01").cast("date"), pick(0, 16000).cast("int"))
    clock = lambda pattern: F.format_string(pattern, pick(1, 24), pick(2, 60), pick(3, 60))
    code = word(4, "INV", "ORD", "PO", "SKU", "REF", "DOC", "SN", "ISBN", "CASE", "ID", "order", "item", "ticket", "invoice")
    number = F.format_string("%010d", F.pmod(F.xxhash64("id", F.lit(5)), F.pow(F.lit(10), 2 + pick(6, 9)).cast("long")))
    folder = word(7, "data", "logs", "images", "archive", "backup", "reports", "release")
    forms = [F.concat(F.date_format(day, "yyyyMMdd"), F.lit("T"), clock("%02d%02d%02d"), F.lit("Z")),
             F.concat_ws("-", code, F.year(day).cast("string"), number),
             F.concat(folder, F.date_format(day, "/yyyy/MM/dd/"), F.format_string("part-%05d", pick(8, 2000))),
             F.concat(folder, F.date_format(day, "_yyyy-MM-dd_"), clock("%02d-%02d-%02d")),
             F.concat(code, F.lit("-"), number, F.format_string("%03d", pick(9, 1000))),
             F.concat(word(10, "build-", "version-", "v", "rev-"), F.date_format(day, "yyyyMMdd"), F.format_string("-%d-r%d", pick(11, 3000), pick(12, 40)))]
    return spark.range(n).select(F.get(F.array(*forms), (F.col("id") % len(forms)).cast("int")).alias("value"))


def labelled_strings(docs: DataFrame, max_documents: int = 2000, n_random: int = 20000) -> DataFrame:
    """Training strings ``value, is_random``: made random strings, and as ordinary ones
    the words of about ``max_documents`` documents, chosen by a hash of their text, and as many made
    identifiers with digits as random strings."""
    n = docs.count()
    few = docs.where(F.pmod(F.xxhash64("text"), F.lit(max(1, n // max_documents))) == 0)
    words = few.select(F.explode(F.regexp_extract_all(
        "text", F.lit(r"(?<![A-Za-z0-9+/_=-])([A-Za-z_-]{5,})"), F.lit(1))).alias("value"))
    return (random_strings(docs.sparkSession, n_random).withColumn("is_random", F.lit(True))
            .unionByName(words.unionByName(ordinary_identifiers(docs.sparkSession, n_random)).withColumn("is_random", F.lit(False))))


def _pairs(value: Column) -> Column:
    """128 * code + next code for each two neighbouring characters of an ASCII string."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    return let(codes, lambda cs: F.transform(
        F.slice(cs, F.lit(2), F.greatest(F.size(cs) - 1, F.lit(0))), lambda c, i: F.get(cs, i) * CODES + c))


def train_ratio(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character given the one before.

    The entry at ``128 * previous + next`` belongs to that pair of ASCII codes. At most 2 * 128 * 128
    counts leave the cluster. Unseen pairs are smoothed; without samples all ratios are 0.
    """
    pairs = samples.select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {True: [smoothing] * CODES ** 2, False: [smoothing] * CODES ** 2}
    for row in pairs.groupBy("is_random", "pair").count().collect():
        counts[row["is_random"]][row["pair"]] += row["count"]
    table = []
    for a in range(0, CODES ** 2, CODES):
        random, ordinary = (counts[k][a:a + CODES] for k in (True, False))
        shift = math.log(sum(ordinary)) - math.log(sum(random))
        table += [math.log(r) - math.log(o) + shift for r, o in zip(random, ordinary)]
    return table


def find_secrets(docs: DataFrame, ratio: list[float], min_mean_ratio: float = 1.0) -> DataFrame:
    """``docs`` with a column ``secrets``: all spans found, sorted by start, then by kind.

    Args:
        docs: rows with ``text``; a null or empty text has no secrets. All columns are kept.
        ratio: from ``train_ratio``.
        min_mean_ratio: mean log-likelihood ratio per character from which a string is random.

    A span is a struct of start, rank (the kind's place in the listed order), end, kind and value.
    Pattern spans are all kept; a random string counts only where no pattern span overlaps it.
    """
    text = F.coalesce("text", F.lit(""))
    # a literal that Spark folds once, not one expression for each entry
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratio)), ",").cast("array<double>")

    def is_random(span: Column) -> Column:
        total = F.aggregate(_pairs(span["value"]), F.lit(0.0), lambda a, p: a + F.get(table, p))
        return total >= min_mean_ratio * (F.length(span["value"]) - 1)

    base = F.concat(*[spans(text, rank, kind, *rule) for rank, (kind, rule) in enumerate(PATTERNS.items())])
    candidates = spans(text, len(PATTERNS), RANDOM, CANDIDATE)
    clear = lambda c, known: ~F.exists(known, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    return docs.withColumn("secrets", let(base, lambda known: F.array_sort(F.concat(
        known, F.filter(candidates, lambda c: clear(c, known) & is_random(c))))))


def redact_secrets(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows of ``find_secrets`` with each secret in ``text`` replaced by ``mark``; overlapping
    spans give one mark. Texts without secrets, null ones included, stay as they are."""
    return found.withColumn("text", replace_spans(F.col("text"), F.col("secrets"), lambda s: F.lit(mark)))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: secrets of each kind, a digest of the pattern spans, and all spans as
    ``kind:start:end``, comma-joined."""
    found = find_secrets(docs.select("doc_id", "text"), train_ratio(labelled_strings(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), F.size(of(RANDOM)).cast("long").alias(f"n_{RANDOM}"))
