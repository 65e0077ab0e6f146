"""Collocations: phrases of up to four words that stand together more often than apart.

Only the longest windows are counted: each word with the three after it, padded where the piece of
text ends. A phrase is the beginning of as many windows as it has occurrences, so one ROLLUP over
the window's columns sums the counts of all shorter phrases, without a pass for each length.

A phrase is as frequent as its rarest part at most. So a first pass counts words and pairs in a table
of hashed counters, a second the phrases of three and four words made of frequent pairs, and the third
cuts windows where they become too rare to matter. Hash collisions only leave windows longer than
needed; all counts are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetric.llm.hashing import RollingHash, mix
from climetric.session import job_dir

WORDS = 4
WINDOW = [f"w{k}" for k in range(1, WORDS + 1)]
# What a byte is: part of a word, a blank between words, or the end of a piece
PART, BLANK, END = 0, 1, 2
KINDS = np.full(256, PART, np.uint8)
KINDS[list(b"\t ")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = END
LOWER = bytes(range(256)).lower()
CHUNK = 2_000_000
PARTS = 32  # of the counter table, so that several tasks add it up


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Texts of a batch in lower case, joined by language and cut between pieces into chunks of some MB."""
    by_lang: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
        if text.is_valid:
            by_lang.setdefault(lang, []).append(text.as_buffer().to_pybytes())
    for lang, texts in by_lang.items():
        data, at = b"\n".join(texts).translate(LOWER), 0
        while at < len(data):
            ends = np.flatnonzero(KINDS[np.frombuffer(data, np.uint8, offset=min(len(data), at + CHUNK))[:CHUNK]] == END)
            end = at + CHUNK + int(ends[0]) if len(ends) else len(data)
            yield lang, data[at:end]
            at = end


def _hasher() -> RollingHash:
    """A hash whose powers are long enough for a usual chunk, so that they are computed once."""
    hasher = RollingHash()
    hasher.load(np.zeros(CHUNK + 100_000, np.uint8))
    return hasher


class _Words:
    """The words of a chunk, with the counters that they and their pairs fall on."""

    def __init__(self, hasher: RollingHash, lang: str, data: bytes, bits: int):
        self.bytes = np.frombuffer(data, np.uint8)
        kinds = KINDS[self.bytes]
        self.inside = kinds == PART
        edges = np.flatnonzero(np.diff(self.inside, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        piece = np.searchsorted(np.flatnonzero(kinds == END), self.starts)
        hasher.load(self.bytes)
        words = hasher.stretches(self.starts, self.ends) + np.uint64(int.from_bytes(hashlib.sha1(lang.encode()).digest()[:8]))
        self.joined = np.append(piece[1:] == piece[:-1], False)[:len(words)]  # with the word after it
        self.hashes, self.bits = np.append(words, np.zeros(WORDS, np.uint64)), bits

    def counters(self, size: int) -> np.ndarray:
        """The counter of the phrase of ``size`` words from each word on."""
        count = len(self.starts)
        phrases = reduce(lambda done, k: done * np.uint64(3) + self.hashes[k:k + count], range(1, size), self.hashes[:count])
        return (mix(phrases) >> np.uint64(64 - self.bits)).astype(np.int64)

    def reach(self, short: np.ndarray, long: np.ndarray | None = None) -> list[np.ndarray]:
        """For 1 to 4 words, whether the phrase of so many from each word on may be frequent.

        ``short`` tells which counters of words and pairs are, ``long`` those of longer phrases.
        """
        known = short[self.counters(1)]
        follows = np.append(self.joined & short[self.counters(2)] & known & np.append(known[1:], False)[:len(known)], np.zeros(WORDS, bool))
        found = [known]
        for size in range(2, WORDS + 1):
            on = found[-1] & follows[size - 2:][:len(known)]
            found.append(on & long[self.counters(size)] if long is not None and size > 2 else on)
        return found

    def text(self) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(offsets), pa.py_buffer(self.bytes[self.inside]))


def _unpack(frequent) -> np.ndarray:
    return np.unpackbits(frequent.value).view(bool)


def _count_hashes(bits: int, least: int, short=None):
    """Hashed counters of a task in compressed parts: of its words and pairs, or with the frequent ones of
    these (``short``) of the longer phrases made of them. They stop at ``least``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counters, found = _hasher(), np.zeros(1 << bits, np.uint8), short and _unpack(short)
        for batch in batches:
            for lang, data in _chunks(batch):
                words = _Words(hasher, lang, data, bits)
                if short:
                    counted = [words.counters(size)[on] for size, on in enumerate(words.reach(found), 1) if size > 2]
                else:
                    counted = [words.counters(1), words.counters(2)[words.joined]]
                places, times = np.unique(np.concatenate(counted), return_counts=True)
                counters[places] = np.minimum(counters[places] + times, least)
        if counters.any():
            pack = zstandard.ZstdCompressor(level=1)
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()),
                                              pa.array([pack.compress(p.tobytes()) for p in np.split(counters, PARTS)])], ["part", "counters"])
    return count


def _add_up(least: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counters").to_pylist()):
                counters = np.frombuffer(zstandard.decompress(packed), np.uint8)
                sums[part] = np.minimum(sums.get(part, np.uint16(0)) + counters.astype(np.uint16), least)
        if sums:
            pack = zstandard.ZstdCompressor(level=1)
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()),
                                              pa.array([pack.compress(s.astype(np.uint8).tobytes()) for s in sums.values()])], ["part", "counters"])
    return add


def _frequent(texts: DataFrame, bits: int, least: int, short=None):
    """Broadcasts which hashed counters reach ``least``, as packed bits: 2**(bits - 3) bytes for any corpus."""
    schema, add = "part int, counters binary", _add_up(least)
    counted = texts.mapInArrow(_count_hashes(bits, least, short), schema)
    # in two steps, so that no task adds up the counters of all others
    some = counted.withColumn("some", F.spark_partition_id() % 64).repartition("part", "some").drop("some").mapInArrow(add, schema)
    found = np.zeros(1 << bits, bool).reshape(PARTS, -1)
    for row in some.repartition("part").mapInArrow(add, schema).toLocalIterator():
        found[row["part"]] = np.frombuffer(zstandard.decompress(row["counters"]), np.uint8) >= least
    return texts.sparkSession.sparkContext.broadcast(np.packbits(found.ravel()))


def _windows(short, long, bits: int):
    """Windows of each batch with their number; a word too rare for any phrase gives an empty window."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found = _hasher(), (_unpack(short), _unpack(long))
        for batch in batches:
            for lang, data in _chunks(batch):
                words = _Words(hasher, lang, data, bits)
                if not len(words.starts):
                    continue
                known, *longer = words.reach(*found)
                names = words.text().filter(pa.array(known)).dictionary_encode()
                code = np.zeros(len(known) + WORDS, np.int64)
                code[:len(known)][known] = names.indices.to_numpy() + 1
                columns = [code[:len(known)], *[np.where(on, code[k:k + len(known)], 0) for k, on in enumerate(longer, 1)]]
                if len(names.dictionary) < 1 << 16:  # equal windows of the chunk are one row
                    packed, times = np.unique(reduce(lambda a, b: a << np.uint64(16) | b, [c.astype(np.uint64) for c in columns]),
                                              return_counts=True)
                    columns = [(packed >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.int64) for k in reversed(range(WORDS))]
                else:
                    times = np.ones(len(known), np.int64)
                texts = pa.concat_arrays([pa.array([""]), names.dictionary])
                for at in range(0, len(times), 100_000):
                    part = slice(at, at + 100_000)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(times[part])), *[texts.take(pa.array(c[part])) for c in columns],
                                                      pa.array(times[part])], ["lang", *WINDOW, "times"])
    return windows


def count_phrases(docs: DataFrame, least: int, bits: int = 25) -> DataFrame:
    """``lang, size, phrase, times`` of every phrase of 1 to 4 words with ``least`` occurrences or more
    (up to 255), and of each language's words in all, with size 0 and an empty phrase.

    ``bits`` sets the number of hashed counters: more of them save shuffled rows, none changes a count.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    short = _frequent(texts, bits, least)
    long = _frequent(texts, bits, least, short)
    windows = texts.mapInArrow(_windows(short, long, bits), f"lang string, {', '.join(f'{w} string' for w in WINDOW)}, times long")
    sums = windows.rollup("lang", *WINDOW).agg(F.sum("times").alias("times"), F.grouping_id().alias("without"))
    # grouping_id has a bit for each column summed over, the last column lowest
    size = reduce(lambda c, k: c.when(F.col("without") == (1 << (WORDS - k)) - 1, k), range(WORDS + 1), F.when(F.lit(False), 0))
    last = reduce(lambda c, k: c.when(F.col("size") == k, F.col(WINDOW[k - 1])), range(1, WORDS + 1), F.when(F.col("size") == 0, "total"))
    return (sums.withColumn("size", size).where(F.col("size").isNotNull() & (last != "") & ((F.col("times") >= least) | (F.col("size") == 0)))
            .select("lang", "size", F.concat_ws(" ", *WINDOW).alias("phrase"), "times"))


def _words(phrase: str | Column, first: int, count: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def find_collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The best phrases of 2 to 4 words of each language, by how rarely their two parts stand apart.

    A-Z count as a-z. Pieces end at ``. , ; : ! ?`` and line breaks, words at blanks and tabs. A
    phrase cut after its first words has a score of two million times its occurrences over those of
    both parts; the lowest-scoring cut counts, the earliest if several do.

    Args:
        docs: ``lang, text``; other columns are ignored. A null lang is ``und``, a null text is empty,
            and every row counts, repeated ones too.
        least: occurrences that a phrase needs (up to 255).
        covered: a phrase is left out if a longer one that holds it has this percentage of its occurrences.
        top: phrases returned per language.

    Returns:
        lang, rank, phrase, a (its occurrences), l and r (those of both parts), n (the language's
        words) and score. Equal scores are ordered by occurrences, then by the phrase's bytes. A
        corpus without such phrases gives no rows.
    """
    folder = job_dir(docs.sparkSession, "collocations")
    count_phrases(docs, least).write.parquet(f"{folder}/phrases")
    phrases = docs.sparkSession.read.schema("lang string, size int, phrase string, times long").parquet(f"{folder}/phrases")
    candidates = phrases.where("size > 1").select("lang", "size", "phrase", F.col("times").alias("a"))

    inner = F.explode(F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: F.array_join(F.slice(F.split("phrase", " "), at, n), " "))))))
    longer = (candidates.where("size > 2").select("lang", inner.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered} * a"))

    cut = kept.select("lang", "size", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")) \
        .withColumns({"left": _words("phrase", 1, F.col("cut")), "right": _words("phrase", F.col("cut") + 1, F.col("size"))})
    parts = phrases.where("size > 0")
    scored = (cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    totals = phrases.where("size = 0").select("lang", F.col("times").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
