"""Benchmark decontamination by latent semantic retrieval.

A distributed randomised SVD of the corpus's TF-IDF passages gives a small latent space. Windows over
every text, as wide as each benchmark item, are compared with the items by the cosine of their latent
vectors. For the close ones, a longest common subsequence with the item and a check of its answer tell
copies and close paraphrases from mere likeness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm.hashing import RollingHash
from climetric.session import job_dir

TERMS = 8192  # columns of the TF-IDF matrix; words share them by hash
RANK = 64
COMMON = 16  # strongest directions, of function words and languages, which all passages share
PASSAGE = 24  # words
CELL = 4  # words; windows start and end between cells
BLOCK = 1 << 16  # words taken at once
SLICES = 16  # parts of a sketch, each summed on its own
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))  # bytes that do not belong to the word before them


def _terms(hasher: RollingHash, texts: list[str | None]) -> list[np.ndarray]:
    """Column of each word of each text, in lower case, split at white space and without punctuation at its end."""
    words = [(text or "").lower().split() for text in texts]
    data = np.frombuffer(" ".join(chain.from_iterable(words)).encode(), np.uint8)
    if not len(data):
        return [np.zeros(0, np.uint16) for _ in texts]
    hasher.load(data)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(data)]])
    closed = PUNCTUATION[data[ends - 1]] & (ends - starts > 1)
    terms = (hasher.stretches(starts, ends - closed) % np.uint64(TERMS)).astype(np.uint16)
    return np.split(terms, np.cumsum([len(w) for w in words])[:-1])


def _together(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in groups of about ``BLOCK`` characters, as short ones cost less together."""
    held, n = [], 0
    for text in texts:
        held.append(text)
        n += len(text or "")
        if n >= BLOCK:
            yield held
            held, n = [], 0
    if held:
        yield held


def _read_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RollingHash()
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            terms = [t.tobytes() for texts in _together(t.as_py() for t in part.column("text")) for t in _terms(hasher, texts)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(terms, pa.binary())], ["doc_id", "terms"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Passages of about ``BLOCK`` words, one a row; texts are not joined, and ``TERMS`` fills up their last passages."""
    held, n, filling = [], 0, np.full(PASSAGE, TERMS, np.uint16)
    for batch in batches:
        for raw in batch.column("terms"):
            terms = np.frombuffer(raw.as_py(), np.uint16)
            for first in range(0, len(terms), BLOCK):
                part = terms[first:first + BLOCK]
                held += [part, filling[:-len(part) % PASSAGE]]
                n += len(part)
                if n >= BLOCK:
                    yield np.concatenate(held).reshape(-1, PASSAGE)
                    held, n = [], 0
    if n:
        yield np.concatenate(held).reshape(-1, PASSAGE)


def inverse_frequencies(terms: DataFrame) -> np.ndarray:
    """Logarithm of all passages over those with the term, from every passage of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(TERMS + 1, np.int64)
        for passages in _passages(batches):
            passages = np.sort(passages, axis=1)
            new = np.ones(passages.shape, bool)
            new[:, 1:] = passages[:, 1:] != passages[:, :-1]
            found[:TERMS] += np.bincount(passages[new], minlength=TERMS + 1)[:TERMS]
            found[TERMS] += len(passages)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(found)], ["term", "passages"])

    rows = terms.mapInArrow(count, "term long, passages long").groupBy("term").agg(F.sum("passages")).collect()
    found = np.zeros(TERMS + 1)
    for term, n in rows:
        found[term] = n
    return np.log((found[TERMS] + 1) / (found[:TERMS] + 1)).astype(np.float32)


def _latent(passages: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum of the vectors of each passage's terms; ``vectors`` ends with zeros for what fills up a passage."""
    latent = np.zeros((len(passages), vectors.shape[1]), np.float32)
    for k in range(0, len(passages), 256):  # few enough for the processor's cache
        for words in passages[k:k + 256].T.astype(np.intp):
            latent[k:k + 256] += vectors.take(words, axis=0)
    return latent


def _summed(terms: DataFrame, product: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum over all passages of the matrices that ``product`` makes of some of them."""
    rows = shape[0] // SLICES

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for passages in _passages(batches):
            total += product(passages)
        total = total.astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(SLICES)), pa.array([total[k * rows:(k + 1) * rows].tobytes() for k in range(SLICES)])], ["slice", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column("slice").to_pylist(), batch.column("part")):
                part = np.frombuffer(part.as_py(), np.float32)
                sums[k] = sums[k] + part if k in sums else part.astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tobytes() for v in sums.values()])], ["slice", "part"])

    schema, out = "slice long, part binary", np.zeros(shape)
    for k, part in terms.mapInArrow(multiply, schema).repartition("slice").mapInArrow(add, schema).collect():
        out[k * rows:(k + 1) * rows] += np.frombuffer(part, np.float64).reshape(-1, shape[1])
    return out


def _weighted(basis: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.concatenate([basis * weights[:, None], np.zeros_like(basis[:1])])


def _gram(terms: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Product of the TF-IDF matrix's transpose, the matrix and ``basis``, summed over all passages."""
    vectors = _weighted(basis, weights)

    def product(passages: np.ndarray) -> np.ndarray:
        words, out = passages.ravel().astype(np.intp), np.zeros((basis.shape[1], TERMS + 1))
        for direction, row in zip(_latent(passages, vectors).T.astype(np.float64), out):
            row += np.bincount(words, np.repeat(direction, PASSAGE), TERMS + 1)
        return out[:, :TERMS].T

    return _summed(terms, product, basis.shape) * weights[:, None]


def _strengths(terms: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Products of the directions of ``basis`` with each other, as the passages have them."""
    vectors = _weighted(basis, weights)

    def product(passages: np.ndarray) -> np.ndarray:
        latent = _latent(passages, vectors).astype(np.float64)
        return latent.T @ latent

    return _summed(terms, product, (basis.shape[1], basis.shape[1]))


def latent_space(terms: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each term, and its vector in the space of the ``RANK`` strongest
    directions but for the ``COMMON`` first.

    Randomised SVD with one power step: two passes over all passages, of which a fixed-size sketch
    leaves each task. Directions are scaled to equal strength, so frequent words do not rule.
    """
    weights = inverse_frequencies(terms)
    start = np.random.default_rng(7).standard_normal((TERMS, RANK)).astype(np.float32)
    basis = np.linalg.qr(_gram(terms, weights, start))[0].astype(np.float32)
    strength, turn = np.linalg.eigh(_strengths(terms, weights, basis))
    usable = strength > max(strength.max(), 1e-12) * 1e-6
    usable[max(1, RANK - COMMON):] = False
    vectors = basis @ (turn[:, usable] / np.sqrt(strength[usable]))
    return weights, (vectors * weights[:, None]).astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, by bit-parallel steps over ``b``."""
    places: dict[int, int] = {}
    for k, term in enumerate(a.tolist()):
        places[term] = places.get(term, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for term in b.tolist():
        match = row & places.get(term, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


class _Items:
    """Benchmark items ready for the search: by width of the windows they are looked for in, with their latent vectors.

    Each item also has up to 64 marks for its rarest words. Where enough of the item stands, ``needed`` of
    them must show, which rules out most windows that are merely alike before any closer look.
    """

    def __init__(self, rows: list, weights: np.ndarray, vectors: np.ndarray, min_common: float, min_answer: float):
        hasher, dims = RollingHash(), vectors.shape[1]
        self.ids = [r["item_id"] for r in rows]
        self.terms = _terms(hasher, [r["text"] for r in rows])
        self.latent, self.answers = np.zeros((len(rows), dims), np.float32), []
        self.marks, self.needed = np.zeros((len(rows), TERMS + 1), np.uint64), np.zeros(len(rows), np.int64)
        self.lengths = np.array([len(t) for t in self.terms], np.int64)
        widths: dict[tuple[int, int], list[int]] = {}
        for k, (answer, terms) in enumerate(zip(_terms(hasher, [r["answer"] for r in rows]), self.terms)):
            answer, rarest = np.unique(answer), np.unique(terms)
            rarest = rarest[np.argsort(-weights[rarest], kind="stable")]
            self.answers.append(answer if len(answer) else rarest[:-(-len(rarest) // 3)])  # the rarest words stand for a missing answer
            missing = int(len(terms) * (1 - min_common) + 1e-9)
            marked = rarest[:min(64, missing + -(-len(terms) // 5))]
            self.marks[k, marked] = np.uint64(1) << np.arange(len(marked), dtype=np.uint64)
            self.needed[k] = len(marked) - missing  # none for long items, whose vectors say enough
            latent = vectors[terms].sum(axis=0)
            self.latent[k] = latent / max(np.linalg.norm(latent), 1e-9)
            step = max(1, len(terms) // (4 * CELL))
            widths.setdefault((step, -(-(len(terms) + step * CELL - 1) // (step * CELL)) * step), []).append(k)
        # cells from one window to the next and in each; some window holds the whole item wherever it starts
        self.widths = {width: np.array(owners) for width, owners in widths.items()}

    def windows(self, terms: np.ndarray, vectors: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items, and first words of the windows whose latent vectors are close to theirs; ``terms`` fills whole cells."""
        reach = max((width for _, width in self.widths), default=0)
        for begin in range(0, len(terms), BLOCK):
            part = terms[begin:begin + BLOCK + reach * CELL]
            cells = _latent(part.reshape(-1, CELL), vectors)
            sums = np.concatenate([np.zeros_like(cells[:1]), cells.cumsum(axis=0)])
            sums = np.concatenate([sums, np.repeat(sums[-1:], reach, axis=0)])
            for (step, width), owners in self.widths.items():
                first = np.arange(-(begin // CELL) % step, min(BLOCK, len(part)) // CELL, step)
                if not len(first):
                    continue
                latent = sums[first[0] + width:first[-1] + width + 1:step] - sums[first[0]:first[-1] + 1:step]
                least = min_cosine * np.maximum(np.sqrt(np.einsum("ij,ij->i", latent, latent)), 1e-9)
                for k in range(0, len(owners), 256):
                    group = owners[k:k + 256]
                    item, at = np.divmod(np.flatnonzero(self.latent[group] @ latent.T >= least), len(first))
                    yield group[item], begin + first[at] * CELL

    def with_marks(self, terms: np.ndarray, item: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which of these windows have the item's rare words within about its length around them."""
        enough = self.needed[item] <= 0
        unsure = np.flatnonzero(~enough)
        if not len(unsure):
            return enough
        n = int(self.lengths[item].max())
        width, begin, end = 3 * n + n // 4 + CELL, int(at.min()) - n, int(at.max()) + 2 * n + n // 4 + CELL
        part, inside = np.full(end - begin, TERMS, np.intp), terms[max(begin, 0):end]
        part[max(-begin, 0):][:len(inside)] = inside
        around, marks = np.lib.stride_tricks.sliding_window_view(part, width), self.marks.ravel()
        for some in np.array_split(unsure, -(-len(unsure) * width // BLOCK)):
            places = around[at[some] - n - begin]
            places += item[some, None] * self.marks.shape[1]
            shown = np.bitwise_or.reduce(marks.take(places), axis=1)
            enough[some] = np.bitwise_count(shown) >= self.needed[item[some]]
        return enough


FOUND = "doc_id long, item_id long, first_word long, cosine double, common_share double"


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Whole documents of about ``BLOCK`` words together: ids, borders, and terms with each document filled up to whole cells."""
    ids, held, n = [], [], 0

    def pack() -> tuple[list, np.ndarray, np.ndarray]:
        ends = np.cumsum([-(-len(t) // CELL) * CELL for t in held])
        terms = np.full(ends[-1], TERMS, np.uint16)
        for end, t in zip(ends, held):
            start = end - -(-len(t) // CELL) * CELL
            terms[start:start + len(t)] = t
        return ids, np.concatenate([[0], ends]), terms

    for batch in batches:
        for doc, raw in zip(batch.column("doc_id").to_pylist(), batch.column("terms")):
            terms = np.frombuffer(raw.as_py(), np.uint16)
            if len(terms):
                ids.append(doc)
                held.append(terms)
                n += len(terms)
            if n >= BLOCK:
                yield pack()
                ids, held, n = [], [], 0
    if n:
        yield pack()


def _search(items: _Items, vectors: np.ndarray, min_cosine: float, min_common: float, min_answer: float):
    vectors = np.concatenate([vectors, np.zeros_like(vectors[:1])])  # what fills up a document has no direction

    def closest(terms: np.ndarray, item: int, at: int) -> tuple[int, float]:
        """First word and cosine of the passage of the item's own length that is closest to it around a window."""
        n, start = len(items.terms[item]), max(0, at - CELL)
        sums = vectors[terms[start:at + 2 * n + n // 4 + 2 * CELL]].cumsum(axis=0, dtype=np.float64)
        sums = np.concatenate([np.zeros_like(sums[:1]), sums])
        first = np.arange(min(at - start + n // 4 + 2 * CELL, len(sums) - 1))
        latent = sums[np.minimum(first + n, len(sums) - 1)] - sums[first]
        cosine = latent @ items.latent[item] / np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
        return start + int(cosine.argmax()), float(cosine.max())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, borders, terms in _documents(batches):
            best: dict[tuple[int, int], tuple[int, float, float]] = {}
            seen = set()
            for item, at in items.windows(terms, vectors, min_cosine):
                close = items.with_marks(terms, item, at)
                item, at = item[close], at[close]
                owner = np.searchsorted(borders, at, "right") - 1
                for k, doc, place in zip(item.tolist(), owner.tolist(), at.tolist()):
                    own, words = terms[borders[doc]:borders[doc + 1]], items.terms[k]
                    first, closeness = closest(own, k, place - int(borders[doc]))
                    if (doc, k, first) in seen or (doc, k) in best and closeness <= best[doc, k][1]:
                        continue
                    seen.add((doc, k, first))
                    near = own[max(0, first - len(words)):first + 2 * len(words)]
                    if np.isin(items.answers[k], near).mean() < min_answer:
                        continue
                    share = common_subsequence(words, near) / len(words)
                    if share >= min_common:
                        best[doc, k] = (first, closeness, share)
            if best:
                rows = [(ids[doc], items.ids[k], *found) for (doc, k), found in best.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in FOUND.split(", ")])
    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.45, min_common: float = 0.6,
                            min_answer: float = 0.5, items_at_once: int = 1000) -> DataFrame:
    """Documents that hold a benchmark item or a close paraphrase of it.

    Args:
        docs: ``doc_id, text``; other columns are ignored. A null or blank text holds nothing.
        benchmark: ``item_id, text`` and, if there is one, ``answer``. Items without a word are left
            out; repeated ids are searched each on its own. Large sets are searched in blocks.
        min_cosine: closeness in the latent space from which a window is a candidate.
        min_common: share of the item's words that must stand near it in the same order.
        min_answer: share of the answer's words, or else of the item's rarest third, that must too.

    Returns:
        One row per document and item: doc_id, item_id, first_word (of the passage), cosine and
        common_share.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "decontamination")
    schema = "doc_id long, terms binary"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_read_terms, schema).write.parquet(f"{folder}/terms")
    terms = spark.read.schema(schema).parquet(f"{folder}/terms")
    weights, vectors = latent_space(terms)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer")).where(F.col("text").rlike(r"\S"))
    blocks = max(1, -(-items.count() // items_at_once))
    found = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        part = terms.mapInArrow(_search(_Items(rows, weights, vectors, min_common, min_answer), vectors, min_cosine, min_common, min_answer), FOUND)
        found = part if found is None else found.unionByName(part)
    return found
