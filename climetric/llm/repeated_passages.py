"""Removal of passages that occur earlier in the corpus, by prefix-free parsing.

Rolling-hash triggers cut every text into overlapping phrases, so that equal passages are cut alike
wherever they stand. Each ``LENGTH``-byte string lies in exactly one phrase. The sorted dictionary of
phrases settles those that recur whole. Only where different phrases share a trigger are their
suffixes, down to ``LENGTH`` bytes, sorted as well. Highly repetitive text costs a few phrases for
each copy, not a suffix for each byte.

Strings are compared by 64-bit hashes. Suffixes are sorted by hash, not by letter: for repeats only
their equality and the order of documents matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm.hashing import RollingHash
from climetric.session import job_dir

LENGTH = 100
TRIGGER = 32  # bytes of the strings among which the trigger is chosen
BLOCK = 1 << 20  # bytes of texts hashed at once; a longer text is hashed on its own


def _sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbouring values."""
    n, step = len(x) - width + 1, 1
    while 2 * step <= width:
        x = best(x[:-step], x[step:])
        step *= 2
    return best(x[:n], x[width - step:width - step + n])


class Parser:
    """Phrases of texts: per phrase its trigger, hash, first window and end window (exclusive)."""

    def __init__(self):
        self.hash = RollingHash()

    def parse(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """For joined texts that end at ``ends``; also each phrase's text number."""
        if len(data) < LENGTH:
            return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
        self.hash.load(data)
        self._strings = self.hash.equal_length(TRIGGER)
        self._triggers = trigger = _sliding(np.minimum, self._strings, LENGTH - TRIGGER + 1)
        new = np.ones(len(trigger) + 1, bool)
        new[1:-1] = trigger[1:] != trigger[:-1]
        # windows over the end of a text are none
        inside = np.ones(len(trigger), bool)
        new[ends[ends < len(trigger)]] = True
        for e in ends.tolist():
            inside[max(0, e - LENGTH + 1):e] = False
            if 0 < e - LENGTH + 1 < len(new):
                new[e - LENGTH + 1] = True
        cuts = np.flatnonzero(new)
        start, end = cuts[:-1], cuts[1:]
        start, end = start[inside[start]], end[inside[start]]
        return trigger[start], self.hash.stretches(start, end + LENGTH - 1), start, end, np.searchsorted(ends, start, "right")


    def recurring(self) -> np.ndarray:
        """Triggers that stand at several places of the text parsed last. Only windows that have one
        of these can recur in that text."""
        edge = np.zeros(LENGTH - TRIGGER, np.uint64)
        highest = _sliding(np.maximum, np.concatenate([edge, self._triggers, edge]), LENGTH - TRIGGER + 1)
        found, times = np.unique(self._strings[self._strings == highest], return_counts=True)
        return found[times > 1]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``BLOCK`` bytes: first and last row, joined text bytes and each text's end."""
    texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, first = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first + 1:last + 1] - offsets[first]
        first = last


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = Parser()
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for first, last, data, ends in _blocks(batch):
            trigger, phrase, _, _, text = parser.parse(data, ends)
            yield pa.RecordBatch.from_arrays([pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)),
                                              pa.array(ids[first:last][text])], ["trigger", "phrase", "doc_id"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by trigger, phrase and document: later copies of a phrase (``again``), and
    the first copy of each of several phrases that share a trigger. Memory does not grow with a key."""
    last = None  # the last first copy, told of only when the next one is known: trigger, phrase, doc_id, shared
    current = None

    def out(phrase, doc, again):
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(phrase), pa.array(np.full(len(doc), again))],
                                          ["doc_id", "phrase", "again"])

    for batch in batches:
        if not batch.num_rows:
            continue
        t, p, d = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        before = current or (~t[0], p[0], d[0])
        pt, pp, pd = (np.concatenate([[b], x[:-1]]) for b, x in zip(before, (t, p, d)))
        same = (t == pt) & (p == pp)
        later = same & (d != pd)  # a document's own repeats are found in the document
        current = (t[-1], p[-1], d[-1])
        # a copy is later than the first one's document for all rows behind the first change of document
        yield out(p[later], d[later], True)
        starts = ~same
        ft, fp, fd = t[starts], p[starts], d[starts]
        if last:
            ft, fp, fd = (np.concatenate([[b], x]) for b, x in zip(last, (ft, fp, fd)))
        if len(ft):
            with_next = ft[1:] == ft[:-1]
            shared = np.concatenate([[bool(last and last[3])], with_next]) | np.concatenate([with_next, [False]])
            yield out(fp[:-1][shared[:-1]], fd[:-1][shared[:-1]], False)
            last = (ft[-1], fp[-1], fd[-1], bool(shared[-1]))
    if last and last[3]:
        yield out(np.array([last[1]]), np.array([last[2]]), False)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows of the listed phrases of each text."""
    parser = Parser()
    for batch in batches:
        ids, listed = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("phrases")
        for first, last, data, ends in _blocks(batch):
            _, phrase, start, end, text = parser.parse(data, ends)
            wanted = np.zeros(len(phrase), bool)
            edges = np.searchsorted(text, np.arange(last - first + 1))
            for k in range(last - first):
                own = slice(edges[k], edges[k + 1])
                wanted[own] = np.isin(phrase[own].view(np.int64), listed[first + k].values.to_numpy())
            start, end, text = start[wanted], end[wanted], text[wanted]
            if len(start):
                size = end - start
                at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                suffix = pa.array(parser.hash.stretches(at, at + LENGTH).view(np.int64))
                yield pa.RecordBatch.from_arrays([suffix, suffix, pa.array(ids[first:last][np.repeat(text, size)])],
                                                 ["trigger", "phrase", "doc_id"])


def _covered(parser: Parser, data: np.ndarray, phrases: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which bytes of one text lie in a string that starts earlier, in it or in an earlier document."""
    trigger, phrase, start, end, _ = parser.parse(data, np.array([len(data)]))
    depth = np.zeros(len(data) + 1, np.int64)
    again = np.isin(phrase.view(np.int64), phrases)
    np.add.at(depth, start[again], 1)
    np.add.at(depth, end[again] + LENGTH - 1, -1)
    own = np.isin(trigger, parser.recurring()) if len(trigger) else np.zeros(0, bool)
    if own.any() or len(windows):
        look = ~again & (own | (len(windows) > 0))
        size = (end - start)[look]
        at = np.repeat(start[look] - np.cumsum(size) + size, size) + np.arange(size.sum())
        hashes = parser.hash.stretches(at, at + LENGTH)
        earlier = np.ones(len(at), bool)
        earlier[np.unique(hashes, return_index=True)[1]] = False
        at = at[earlier | np.isin(hashes.view(np.int64), windows)]
        np.add.at(depth, at, 1)
        np.add.at(depth, at + LENGTH, -1)
    return np.cumsum(depth[:-1]) > 0


REMOVED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = Parser()
    for batch in batches:
        rows, none = [], np.zeros(0, np.int64)
        lists = [batch.column(n) for n in ("phrases", "windows")]
        for k, text in enumerate(batch.column("text")):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            gone = _covered(parser, data, *(x[k].values.to_numpy() if x[k].is_valid else none for x in lists))
            edges = np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))
            rows.append((len(data), int(gone.sum()), int((edges == 1).sum()), data[~gone].tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()]))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of any 100-byte string that also starts earlier.

    Earlier is a smaller doc_id, or an earlier place in the same document; strings may overlap and
    are judged on the input.

    Args:
        docs: ``doc_id, text``, ids unique; other columns are ignored. A null text counts as empty,
            and a text of fewer than 100 bytes stays whole.

    Returns:
        doc_id, n_bytes, n_removed, n_spans (runs removed) and kept, the bytes that stay.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "repeated_passages")
    keys, found = "trigger long, phrase long, doc_id long", "doc_id long, phrase long, again boolean"
    sort = lambda rows: rows.repartition("trigger").sortWithinPartitions("trigger", "phrase", "doc_id")
    sort(texts.mapInArrow(_phrases, keys)).mapInArrow(_repeats, found).write.parquet(f"{folder}/phrases")
    phrases = spark.read.schema(found).parquet(f"{folder}/phrases")
    shared = phrases.where("not again").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    suffixes = texts.join(shared, "doc_id").mapInArrow(_suffixes, keys)
    sort(suffixes).mapInArrow(_repeats, found).where("again").write.parquet(f"{folder}/windows")
    windows = spark.read.schema(found).parquet(f"{folder}/windows")
    # at most one entry for each byte of a document
    marks = (phrases.where("again").select("doc_id", "phrase", F.lit(None).cast("long").alias("window"))
             .unionByName(windows.select("doc_id", F.lit(None).cast("long").alias("phrase"), F.col("phrase").alias("window")))
             .groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"), F.collect_set("window").alias("windows")))
    return texts.join(marks, "doc_id", "left").mapInArrow(_remove, REMOVED)


def repeated_passages_report(docs: DataFrame) -> DataFrame:
    """What is removed from each document, with a digest of what stays."""
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
