"""Packing by concatenating and cutting: token ids of all documents, cut into fixed windows.

Tokenised documents are written once with each partition's running token count. Prefix sums over
the partition totals turn these into global offsets, and every document is cut where its offsets
cross a window's edge, so windows are full but for the last one and no partition waits for another.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window
from tokenizers import Tokenizer

from climetric.session import job_dir

END_OF_DOCUMENT = 1
WORD_CACHE = 600_000  # words whose ids a worker remembers


def tokenizer_file() -> str:
    """The default tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Ids of whole texts from a lower-casing BPE tokenizer that never joins words across white space.

    Each distinct word is encoded once and remembered. New words of plain Latin script go through a
    faster BPE library over the same merges, in which a zero byte stands for the end of a word; all
    other words go through the tokenizer itself. Both give the ids of encoding the whole text.
    """

    PLAIN = re.compile("(?!.*<\\|)[!-~\u00a1-\u024f]+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {t["content"] for t in spec["added_tokens"]}
        # byte-level vocabularies write each byte as a printable character: itself, or one from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {}
        for token, k in spec["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix("</w>")
                ranks[bytes(byte_of[c] for c in word) + b"\0" * (word != token)] = k
        self._merges = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self._between = ranks[b"\x01\0"]
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        plain, rest = [], []
        for w in words:
            (plain if self.PLAIN.fullmatch(w) else rest).append(w)
        if plain:
            joined = unicodedata.normalize("NFC", " \x01 ".join(plain)).lower()
            ids = self._merges.encode_to_numpy("\0".join(self._pieces.findall(joined)) + "\0").astype("<u4")
            cuts = [0, *(4 * np.flatnonzero(ids == self._between)).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self._known[plain[0]] = data[:cuts[1]]
            self._known.update(zip(plain[1:], [data[a + 4:b] for a, b in zip(cuts[1:], cuts[2:])]))
        for word, found in zip(rest, self._tokenizer.encode_batch(rest, add_special_tokens=False)):
            self._known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self._known)
        if len(self._known) + len(new) > WORD_CACHE:
            self._known.clear()
            new = set().union(*split)
        if new:
            self._learn(sorted(new))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


TOKENS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("part", T.LongType()),
    T.StructField("before", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("ids", T.BinaryType())])


def tokenize(docs: DataFrame, path: str) -> DataFrame:
    """Ids of every document, with its partition's number and the ids before it in the partition."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = WordTokenizer(path), TaskContext.get().partitionId(), 0
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            texts, step = batch.column("text"), 256
            for k in range(0, batch.num_rows, step):  # small slices bound the memory for long texts
                ids = [x + end for x in tokenizer.encode([t or "" for t in texts.slice(k, step).to_pylist()])]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(k, step), pa.array(np.full(len(ids), part)), pa.array(starts),
                    pa.array(counts), pa.array(ids, pa.binary())], TOKENS.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, TOKENS)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048) -> DataFrame:
    """Pieces of documents laid end to end in sequences of ``window`` ids.

    Args:
        docs: ``doc_id, text``; other columns are ignored. A null or empty text gives only the
            end-of-document id. Repeated rows are packed each on its own.
        tokenizer: path of a word-level tokenizer file that all executors can read.

    Returns:
        One row per piece: doc_id, start (the document's ids before it), length, ids (little-endian
        unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence. Only the last
        sequence may be shorter than ``window``. No documents give no rows.
    """
    spark = docs.sparkSession
    written = job_dir(spark, "packing")
    tokenize(docs, tokenizer).write.parquet(written)
    rows = spark.read.schema(TOKENS).parquet(written)
    totals = rows.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # one row per partition of the first pass, so this window and the join stay small
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    at = F.col("base") + F.col("before")
    placed = rows.join(F.broadcast(offsets), "part").select("doc_id", "doc_tokens", "ids", at.alias("at"))
    first, last = F.floor(F.col("at") / window), F.floor((F.col("at") + F.col("doc_tokens") - 1) / window)
    begin = F.greatest(F.col("sequence_id") * window, F.col("at"))
    end = F.least((F.col("sequence_id") + 1) * window, F.col("at") + F.col("doc_tokens"))
    return (placed.select("*", F.explode(F.sequence(first, last)).alias("sequence_id"))
            .select("doc_id", (begin - F.col("at")).alias("start"), (end - begin).alias("length"),
                    F.expr(f"substring(ids, int(4 * (greatest(sequence_id * {window}, at) - at)) + 1, "
                           f"int(4 * (least((sequence_id + 1) * {window}, at + doc_tokens) "
                           f"- greatest(sequence_id * {window}, at))))").alias("ids"),
                    "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * window).alias("offset")))


def packing_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The pieces of ``pack_documents`` with a CRC-32 of their ids instead of the ids."""
    return pack_documents(docs, tokenizer or tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
