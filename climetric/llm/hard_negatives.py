"""Hard negatives: rows that score almost as well against an anchor as its positives, with another label.

Every vector is rotated and stored as one-bit codes: the signs of its components, then, under another
rotation, the signs of what the first code left over, and so on. Each code has its alignment, which
says how far the vector reaches along it. Counting common bits of a code and an anchor estimates their inner product,
and by Cauchy-Schwarz the true one lies no further off than what the codes left over allows. Only
rows whose interval reaches into the wanted range are scored, in integers, so results are exact.

Anchors and rows meet in blocks. A cell of two blocks returns its own best few for each anchor, so
neither a label with very many rows nor a crowd of equal vectors makes any task larger.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetric.session import job_dir

CODES = 8  # one-bit codes of a vector
PLANES = 7  # bits of an anchor's component
BLOCK = 65_536  # most rows, or anchors, of a cell
AT_ONCE = 100_000  # pairs estimated at a time
CODED = "vec_id long, label int, vector binary, codes binary, alignments binary, left double"
POSITIVES = "anchor_id long, vec_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` with components floor(256 x); one row for each id.

    Rows with a null id, label, vector or component, or one that isn't finite, are left out. Of rows
    that share an id the greatest by label, then vector, stays.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("int").alias("label"), vector.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"))


def rotations(width: int) -> np.ndarray:
    """A rotation for each code, which spreads any vector over all components; the same in every task."""
    return np.linalg.qr(np.random.default_rng(1).standard_normal((CODES, width, width)))[0]


def _bits(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=-1, bitorder="little").view(np.uint64)


def _length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def code_vectors(vectors: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows, codes, words of 64 bits), their alignments, and the length of what they leave over."""
    rest, codes, alignments = vectors, [], []
    for turn in turns:
        turned = rest @ turn
        codes.append(_bits(turned > 0))
        alignments.append(np.abs(turned).mean(axis=1))
        rest = rest - np.where(turned > 0, 1, -1) * alignments[-1][:, None] @ turn.T
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), _length(rest)


def _encode(width: int):
    def encode(batches):
        turns, names = rotations(width), [f.split()[0] for f in CODED.split(", ")]
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.zeros((batch.num_rows, width), np.int64)
            lists = batch.column("vector")
            length = lists.value_lengths().to_numpy()
            vectors[np.arange(width) < length[:, None]] = lists.flatten().to_numpy()
            codes, alignments, left = code_vectors(vectors.astype(np.float64), turns)
            packed = [pa.array([row.tobytes() for row in part]) for part in (vectors, codes, alignments)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *packed, pa.array(left)], names)
    return encode


def _column(values: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


class _Cell:
    """A block of rows, ready to be estimated against anchors."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.alignments = _column(rows["vector"], np.int64), _column(rows["alignments"], np.float64)
        self.codes = _column(rows["codes"], np.uint64).T.reshape(CODES, -1, len(rows)).copy()
        self.left = rows["left"].to_numpy()
        self.ones = np.bitwise_count(self.codes).sum(axis=1)
        self.turns = rotations(self.codes.shape[1] * 64)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each anchor with each row that their codes allow."""
        kind = np.uint16 if self.turns.shape[1] << PLANES < 1 << 16 else np.uint32
        guess, off = np.zeros((len(anchors), len(self.ids))), _length(anchors)[:, None] * self.left
        for c, turn in enumerate(self.turns):
            turned = anchors @ turn
            low = turned.min(axis=1, keepdims=True)
            step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2 ** PLANES - 1), 1e-9)
            levels = np.rint((turned - low) / step).astype(np.int64)
            common = np.zeros(guess.shape, kind)
            for p in reversed(range(PLANES)):
                common += common
                plane = _bits(levels >> p & 1 == 1)
                for word in range(plane.shape[1]):
                    common += np.bitwise_count(plane[:, word, None] & self.codes[c, word])
            # a code is 1 where its bit is set and -1 elsewhere
            whole = (low + step * levels).sum(axis=1, keepdims=True)
            guess += (2 * (step * common + low * self.ones[c]) - whole) * self.alignments[:, c]
            off += _length(turned - low - step * levels)[:, None] * self.alignments[:, c] * math.sqrt(turn.shape[0])
        off += 1e-9 * (np.abs(guess) + off) + 1e-6  # rounding
        return guess - off, guess + off

    def blocks(self, anchors: pd.DataFrame):
        """Anchors, a few at a time, with their intervals."""
        vectors, step = _column(anchors["vector"], np.int64), max(1, AT_ONCE // len(self.ids))
        for at in range(0, len(anchors), step):
            part = vectors[at:at + step]
            yield anchors.iloc[at:at + step], part, *self.intervals(part.astype(np.float64))


def _reach(values: np.ndarray, count: int) -> np.ndarray:
    """The ``count``-th greatest value of each line, minus infinity if there are fewer."""
    if values.shape[1] < count:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, -count, axis=1)[:, -count][:, None]


def _best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` of each group by score, then id."""
    order = np.lexsort((ids, -scores, groups))
    sorted_groups = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < count]


def _positives(count: int):
    def find(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}, dtype="int64")]
        for label, own in anchors.groupby("label"):
            like = rows[rows["label"] == label]
            if len(like):
                cell = _Cell(like)
                for part, vectors, least, most in cell.blocks(own):
                    ids = part["vec_id"].to_numpy()
                    others = ids[:, None] != cell.ids
                    a, r = np.nonzero(others & (most >= _reach(np.where(others, least, -np.inf), count)))
                    scores = (vectors[a] * cell.vectors[r]).sum(axis=1)
                    best = _best(a, scores, cell.ids[r], count)
                    found.append(pd.DataFrame({"anchor_id": ids[a[best]], "vec_id": cell.ids[r[best]], "score": scores[best]}))
        return pd.concat(found)
    return find


def _negatives(count: int, low: int, high: int):
    def find(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        names = [f.split()[0] for f in NEGATIVES.split(", ")]
        found = [pd.DataFrame({n: [] for n in names}, dtype="int64")]
        if len(rows) and len(anchors):
            cell = _Cell(rows)
            for part, vectors, least, most in cell.blocks(anchors):
                ids, other = part["vec_id"].to_numpy(), part["label"].to_numpy()[:, None] != cell.labels
                score = part["positives"].map(lambda p: [q["score"] for q in p])
                top, bottom = score.map(max).to_numpy()[:, None], score.map(min).to_numpy()[:, None]
                # rows that fit every positive for certain set the score that others have to reach
                sure = other & (100 * least >= low * top) & (100 * most <= high * bottom)
                reach = np.maximum(low * bottom / 100, _reach(np.where(sure, least, -np.inf), count))
                a, r = np.nonzero(other & (100 * least <= high * top) & (most >= reach))
                scores = (vectors[a] * cell.vectors[r]).sum(axis=1)
                for k in range(score.map(len).max()):
                    own = np.array([p[k]["vec_id"] if len(p) > k else -1 for p in part["positives"]])
                    bar = np.array([s[k] if len(s) > k else -1 for s in score])[a]  # below zero nothing fits
                    fit = np.flatnonzero((low * bar <= 100 * scores) & (100 * scores <= high * bar))
                    best = fit[_best(a[fit], scores[fit], cell.ids[r[fit]], count)]
                    found.append(pd.DataFrame(dict(zip(names, (ids[a[best]], own[a[best]], bar[best], cell.ids[r[best]], scores[best])))))
        return pd.concat(found)
    return find


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """The closest rows of another label that stay clear of each anchor's positives.

    A score is the inner product of two vectors with components floor(256 x), in 64-bit integers.
    Higher scores come first, equal ones by the smaller id.

    Args:
        rows: ``vec_id, label, embedding``; other columns are ignored. See ``usable_vectors`` for the
            rows that take part. A shorter vector counts as if it ended in zeros.
        anchors: which rows are anchors, as a condition on ``vec_id`` or ``label``.
        positives: how many of the closest other rows of its own label an anchor is paired with.
        negatives: how many rows are returned for each anchor and positive.
        low, high: a negative scores between these percentages of the positive's score. A positive of
            a score below zero has none.

    Returns:
        anchor_id, positive_id, rank, negative_id, positive_score, negative_score. An empty table, or
        one of a single label, gives no rows.
    """
    spark, folder = rows.sparkSession, job_dir(rows.sparkSession, "hard_negatives")
    usable_vectors(rows).write.parquet(f"{folder}/vectors")
    vectors = spark.read.schema("vec_id long, label int, vector array<long>").parquet(f"{folder}/vectors")
    counts = vectors.agg(F.count("vec_id"), F.count_if(anchors), F.max(F.size("vector"))).first()
    width = 64 * max(1, math.ceil((counts[2] or 0) / 64))
    # with few rows, blocks are small enough to give every core some
    blocks, parts = max(1, math.isqrt(counts[0]) // 16, math.ceil(counts[0] / BLOCK)), math.ceil((counts[1] or 1) / BLOCK)
    block, part = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name) for n, name in ((blocks, "block"), (parts, "part")))
    every = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    vectors.mapInArrow(_encode(width), CODED).write.parquet(f"{folder}/coded")
    coded, again = (spark.read.schema(CODED).parquet(f"{folder}/coded") for _ in range(2))
    cells = coded.select("*", block, every(parts, "part")).groupBy("block", "part")
    chosen = again.where(anchors).select("vec_id", "label", "vector")

    near = cells.cogroup(chosen.select("*", part, every(blocks, "block")).groupBy("block", "part")) \
        .applyInPandas(_positives(positives), POSITIVES)
    pairs = _first(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")) \
        .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    paired = chosen.join(pairs, "vec_id").select("*", part, every(blocks, "block"))
    far = cells.cogroup(paired.groupBy("block", "part")).applyInPandas(_negatives(negatives, low, high), NEGATIVES)
    return _first(far, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
