"""Near-duplicate texts by a chosen-path join on word shingles.

Every run splits the texts recursively: a bucket falls apart by a shingle sampled from each text with
one hash function for all, which two texts of similarity J share with probability J. A bucket that
is small enough, or at the last level, is compared by brute force. The number of runs follows from
the recall wanted for pairs just similar enough, and counts for the deepest level.

Texts with equal shingle sets are joined first and take part once, so copies cost nothing more.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.llm.hashing import RollingHash, mix
from climetric.session import job_dir

WORDS = 5
SIMILARITY = 0.8
LEVELS = 4


def shingles(hasher: RollingHash, text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the different runs of ``words`` words, in lower case and split at white space.

    A text of fewer words has one shingle of all its words, and a null or blank text has none.
    """
    data = np.frombuffer(" ".join((text or "").lower().split()).encode(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    hasher.load(data)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(data)]])
    count = max(1, len(starts) - words + 1)
    return np.unique(hasher.stretches(starts[:count], ends[-count:]))


def _path_keys(tokens: np.ndarray, runs: int, levels: int) -> np.ndarray:
    """Bucket of a set at each level of each run: the hash of the shingles sampled so far."""
    seeds = mix(mix(np.arange(1, runs * levels + 1, dtype=np.uint64)))
    sampled, step = np.empty(len(seeds), np.uint64), max(1, 1_000_000 // len(tokens))
    for k in range(0, len(seeds), step):
        sampled[k:k + step] = tokens[mix(tokens ^ seeds[k:k + step, None]).argmin(axis=1)]
    keys = np.empty((runs, levels), np.uint64)
    at = seeds[:runs]
    for level, shared in enumerate(sampled.reshape(levels, runs)):
        at = keys[:, level] = mix(at * np.uint64(3) + shared)
    return keys


SKETCHES = "doc_id long, n long, same long, paths array<array<long>>"


def _sketch(runs: int, levels: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                tokens = shingles(hasher, text.as_py())
                same = int(mix(tokens).sum(dtype=np.uint64).view(np.int64)) if len(tokens) else 0
                rows.append((len(tokens), same, _path_keys(tokens, runs, levels).view(np.int64).tolist() if len(tokens) else []))
            if rows:
                n, same, paths = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(same, pa.int64()),
                                                  pa.array(paths, pa.list_(pa.list_(pa.int64())))], ["doc_id", "n", "same", "paths"])
    return sketch


def _buckets(texts: DataFrame, folder: str, levels: int, most: int) -> DataFrame:
    """Split recursively: (doc_id, run, bucket, size) of all buckets with two texts or more."""
    spark = texts.sparkSession
    waiting = texts.select("doc_id", F.posexplode("paths").alias("run", "path"))
    for level in range(levels):
        keyed = waiting.withColumn("bucket", F.col("path")[level])
        sizes = keyed.groupBy("bucket").agg(F.count("bucket").alias("size")).where("size > 1")
        small = (F.col("size") <= most) | F.lit(level == levels - 1)
        keyed.join(sizes, "bucket").withColumn("settled", small).write.partitionBy("settled").parquet(f"{folder}/level={level}")
        split = spark.read.schema("doc_id long, run int, path array<long>, bucket long, size long, settled boolean") \
            .parquet(f"{folder}/level={level}")
        waiting = split.where("not settled").select("doc_id", "run", "path")
        if waiting.isEmpty():
            break
    return (spark.read.schema("doc_id long, run int, path array<long>, bucket long, size long, settled boolean")
            .parquet(folder).where("settled")
            .select("doc_id", "run", "bucket", "size"))


CELLS = "cell long, side int, run int, doc_id long, buckets array<long>, tokens binary"
LINKS = "doc_id long, other long, links long"


def _deal(runs: int, most: int):
    """Each text's shingles to every bucket it is in. Buckets over ``most`` texts are cut into parts,
    and a cell holds two parts, or one, so that no task gets a whole large bucket."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            for doc, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places")):
                tokens = shingles(hasher, text.as_py()).astype(np.uint32).tobytes()  # the low half tells two texts' shingles apart
                places, buckets, cells = places.as_py(), [0] * runs, []
                for p in places:
                    buckets[p["run"]] = p["bucket"]
                    parts = -(-p["size"] // most)
                    own = int(mix(np.array([doc], np.int64).view(np.uint64))[0] % np.uint64(parts))
                    for other in range(parts):
                        low, high = sorted((own, other))
                        cell = mix(np.array([p["bucket"]], np.int64).view(np.uint64) + np.uint64(low * parts + high))
                        cells.append((int(cell.view(np.int64)[0]), int(own != low) + 2 * (low == high), p["run"]))
                cell, side, run = zip(*cells)
                yield pa.RecordBatch.from_arrays([
                    pa.array(cell), pa.array(side, pa.int32()), pa.array(run, pa.int32()), pa.array([doc] * len(cells)),
                    pa.array([buckets] * len(cells)), pa.array([tokens] * len(cells))],
                    ["cell", "side", "run", "doc_id", "buckets", "tokens"])
    return deal


def _intersections(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each two sets share."""
    n = len(sets)
    owner, tokens = np.repeat(np.arange(n), [len(s) for s in sets]), np.concatenate(sets)
    _, column, times = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(shared.sum()), columns):
        part = slice(*np.searchsorted(column, [first, first + columns]))
        block = np.zeros((n, columns), np.float32)
        block[owner[part], column[part] - first] = 1
        common += block @ block.T
    return common


def _intersections_of_few(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """As ``_intersections``, pair by pair; pairs whose sizes rule out the similarity are left at zero."""
    common = np.zeros((len(sets), len(sets)), np.float32)
    for a, b in itertools.combinations(range(len(sets)), 2):
        if min(len(sets[a]), len(sets[b])) >= similarity * max(len(sets[a]), len(sets[b])) - 1e-3:
            both = np.concatenate([sets[a], sets[b]])
            both.sort()
            common[a, b] = common[b, a] = np.count_nonzero(both[1:] == both[:-1])
    return common


def _links(cell: list[tuple], similarity: float) -> list[tuple[int, int, int]]:
    """Links of each text in a cell, and the smallest id among the texts it is linked with there.

    ``cell`` has (doc_id, side, run, buckets, tokens) of each text, by doc_id.
    """
    ids, side, runs, buckets, tokens = zip(*cell)
    ids, side = np.array(ids), np.array(side)
    sets = [np.frombuffer(t, np.uint32) for t in tokens]
    size = np.array([len(s) for s in sets], np.float32)
    common = _intersections(sets) if len(sets) > 16 else _intersections_of_few(sets, similarity)
    linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
    linked &= (side[:, None] != side[None, :]) | (side[:, None] == 2)
    np.fill_diagonal(linked, False)
    some = linked.any(axis=1)
    if not some.any():
        return []
    # a pair that met in an earlier run was counted there
    earlier, first = np.array(buckets)[:, :runs[0]], linked.copy()
    for own in earlier.T:
        first &= (own[:, None] != own[None, :]) | (own[:, None] == 0)
    label = np.arange(len(ids))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(axis=1, initial=len(ids)))
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    return list(zip(ids[some].tolist(), ids[label[some]].tolist(), first.sum(axis=1)[some].tolist()))


def _compare(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells come one after another; each is compared once it is complete."""
        at, cell, found = None, [], []
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "other", "links"])
        for batch in batches:
            for key, *row in zip(*(batch.column(n).to_pylist() for n in ("cell", "doc_id", "side", "run", "buckets", "tokens"))):
                if key != at:
                    found += _links(cell, similarity) if len(cell) > 1 else []
                    at, cell = key, []
                cell.append(row)
            if len(found) > 10_000:
                yield pack()
                found = []
        found += _links(cell, similarity) if len(cell) > 1 else []
        if found:
            yield pack()
    return compare


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for all nodes of ``a, b`` edges; a component is named by its smallest node.

    Alternating star contraction: each step hangs neighbours on the smallest node nearby, until
    every edge leads to its component's smallest node. Each step is a table, so a lost executor
    costs one step at most.
    """
    spark, before, step = edges.sparkSession, None, 0
    hang = lambda e, low: e.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = hang(both.where("b > a"), low).where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = hang(large, low).unionByName(low.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        small.write.parquet(f"{folder}/step={step}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/step={step}")
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1


def join_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = 0.999,
                         max_bucket: int = 500) -> DataFrame:
    """Classes of texts whose five-word shingles overlap by a Jaccard similarity of ``similarity``.

    Args:
        docs: ``doc_id, text``, ids unique; other columns are ignored. A null or blank text is a
            class of its own.
        recall: least expected share of the similar pairs that are found, also of those just similar
            enough that meet in buckets split down to the last level.
        max_bucket: texts compared at once by brute force.

    Returns:
        doc_id; class_id, the smallest doc_id of all that are linked directly or through others; and
        n_links, the number of different texts found similar to this one. Copies of a text, equal
        but for case and white space, share its class and count once.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "near_duplicates")
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** LEVELS))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts.mapInArrow(_sketch(runs, LEVELS), SKETCHES).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(SKETCHES).parquet(f"{folder}/sketches")
    copies = sketches.where("n > 0").groupBy("n", "same").agg(F.min("doc_id").alias("first"))
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.schema("n long, same long, first long").parquet(f"{folder}/copies")
    different = sketches.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    places = (_buckets(different, f"{folder}/buckets", LEVELS, max_bucket)
              .groupBy("doc_id").agg(F.collect_list(F.struct("run", "bucket", "size")).alias("places")))
    cells = texts.join(places, "doc_id").mapInArrow(_deal(runs, max_bucket), CELLS)
    cells.repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(_compare(similarity), LINKS).write.parquet(f"{folder}/links")
    links = spark.read.schema(LINKS).parquet(f"{folder}/links")
    components = connected_components(links.select(F.col("doc_id").alias("a"), F.col("other").alias("b")), f"{folder}/components")
    counts = links.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("n_links"))
    classes = (copies.join(counts, "first", "left")
               .join(components.select(F.col("node").alias("first"), "component"), "first", "left")
               .select("n", "same", F.coalesce("component", "first").alias("class_id"), "n_links"))
    return (sketches.select("doc_id", "n", "same").join(classes, ["n", "same"], "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
