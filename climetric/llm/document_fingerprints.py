"""Fingerprints of documents from the words that follow very common ones.

Common words stand all over running text but hardly in menus or boilerplate. Each is an anchor, and
with the content words after it forms a signature. Texts are alike as far as their sets of
signatures overlap.

``similar_fingerprints`` finds the like ones in a whole corpus. Sets are indexed by class of length, so
that only those of similar length meet, and within a class by as few signatures as two like sets
must share.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Collection, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.llm.hashing import mix
from climetric.llm.ngram_join import connected_components
from climetric.session import job_dir

# Very common words of English, German, French and Spanish
ANCHORS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
das dem den der des die ein eine er es ist mit nicht sich sie und von war zu
ce dans de du elle en est et il la le les pas pour que qui sur un une
al como con del el las los no para por se su una y
""".split())
CHAIN = 2
WORD = re.compile(r"\w+")


def signatures(text: str | None, anchors: Collection[str] = ANCHORS, chain: int = CHAIN) -> np.ndarray:
    """Sorted 32-bit hashes of the different signatures of a text.

    A signature is an anchor with the next ``chain`` words that aren't anchors, without regard to
    case. A text that has words but no signature has one of all its words, a null or blank text none.
    """
    words, content, marks = WORD.findall((text or "").lower()), [], []
    for word in words:
        if word in anchors:
            marks.append((word, len(content)))
        else:
            content.append(word)
    found = {crc32(" ".join((word, *content[at:at + chain])).encode()) for word, at in marks if at + chain <= len(content)}
    return np.array(sorted(found or ({crc32(" ".join(words).encode())} if words else ())), np.uint32)


def _unpack(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), np.uint32)


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Shared elements of two sorted sets over all of both; two empty sets are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    small, large = sorted((a, b), key=len)
    at = np.searchsorted(large, small)
    shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return shared / (len(a) + len(b) - shared)


def fingerprint(text: Column) -> Column:
    """The signatures of a text as a string, empty for a null or blank text."""
    return F.pandas_udf(lambda texts: texts.map(lambda t: base64.b64encode(signatures(t).tobytes()).decode()), "string")(
        F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """How far two fingerprints overlap, from 0 to 1."""
    return F.pandas_udf(lambda x, y: pd.Series([overlap(_unpack(p), _unpack(q)) for p, q in zip(x, y)], dtype="float64"), "double")(a, b)


def index_keys(signs: np.ndarray, similarity: float) -> np.ndarray:
    """Places of a set in the index; two sets as similar as this share one.

    Of any two such sets, both have a common signature among their lowest ones, as many as can be missing
    in the other and one more. A set stands in its own class of length and in that of the longest set
    that can be as similar.
    """
    n = len(signs)
    lowest = signs[:n - math.ceil(similarity * n - 1e-9) + 1].astype(np.uint64)
    classes = {math.floor(math.log(size) / -math.log(similarity) + 1e-9) for size in (n, n / similarity)}
    return np.concatenate([mix(lowest << np.uint64(16) | np.uint64(c)) for c in classes]).view(np.int64)


def _groups(cell: list[tuple[int, int, np.ndarray]], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all like sets of a cell; ``cell`` has id, side and signatures.

    From the shortest set on, each is compared with those before it that are long enough and not yet
    joined with it. Sets of one side met in another cell.
    """
    cell.sort(key=lambda row: (len(row[2]), row[0]))
    group, first = list(range(len(cell))), 0
    for k, (doc, side, signs) in enumerate(cell):
        while len(cell[first][2]) < similarity * len(signs) - 1e-9:
            first += 1
        for other in range(k - 1, first - 1, -1):
            if group[other] != group[k] and (side != cell[other][1] or side == 2) and overlap(signs, cell[other][2]) >= similarity - 1e-9:
                yield doc, cell[other][0]
                old = group[k]
                group[:k + 1] = [group[other] if g == old else g for g in group[:k + 1]]


def _compare(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells come one after another; each is compared once it is complete."""
        at, cell = None, []

        def links() -> pa.RecordBatch:
            pairs = np.array(list(_groups(cell, similarity)), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            for key, doc, side, signs in zip(*(batch.column(c).to_pylist() for c in ("cell", "doc_id", "side", "fingerprint"))):
                if key != at:
                    yield links()
                    at, cell = key, []
                cell.append((doc, side, _unpack(signs)))
        yield links()
    return compare


def similar_fingerprints(prints: DataFrame, similarity: float = 0.8, most: int = 1000) -> DataFrame:
    """Classes of documents whose fingerprints overlap by ``similarity`` or more.

    Args:
        prints: ``doc_id, fingerprint``, ids unique; other columns are ignored.
        most: about how many sets of one place in the index are compared in one go. A place with more is cut
            into parts, of which every two meet, so no task gets a whole large group and no pair is lost.

    Returns:
        doc_id and class_id, the smallest doc_id of all that are linked directly or through others. Equal
        fingerprints take part once. A null or empty one is a class of its own.
    """
    spark, folder = prints.sparkSession, job_dir(prints.sparkSession, "similar_fingerprints")
    prints = prints.select(F.col("doc_id").cast("long"), "fingerprint", F.xxhash64("fingerprint").alias("h1"), F.crc32("fingerprint").alias("h2"))
    some = prints.where("fingerprint != ''")
    some.groupBy("h1", "h2").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/different")
    different = spark.read.schema("h1 long, h2 long, first long").parquet(f"{folder}/different")
    sets = some.join(different.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "fingerprint")

    keys = F.pandas_udf(lambda column: column.map(lambda f: index_keys(_unpack(f), similarity)), "array<long>")
    sets.select("doc_id", F.explode(keys("fingerprint")).alias("place")).write.parquet(f"{folder}/places")
    places = spark.read.schema("doc_id long, place long").parquet(f"{folder}/places")
    parts = places.groupBy("place").agg(F.count("doc_id").alias("n")).where("n > 1").select("place", F.ceil(F.col("n") / most).alias("parts"))
    own, other = F.pmod(F.xxhash64("doc_id"), "parts"), F.col("other")
    cells = (places.join(parts, "place").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("doc_id", F.xxhash64("place", F.least("own", other), F.greatest("own", other)).alias("cell"),
                     F.when(F.col("own") == other, 2).otherwise((F.col("own") > other).cast("int")).alias("side")))
    (cells.join(sets, "doc_id").repartition("cell").sortWithinPartitions("cell")
     .mapInArrow(_compare(similarity), "a long, b long").write.parquet(f"{folder}/links"))
    classes = connected_components(spark.read.schema("a long, b long").parquet(f"{folder}/links"), f"{folder}/components")
    classes = different.join(classes, F.col("first") == F.col("node"), "left").select("h1", "h2", F.coalesce("component", "first").alias("class_id"))
    return (prints.join(classes, ["h1", "h2"], "left")
            .select("doc_id", F.when(F.col("fingerprint") != "", F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"))
            .withColumn("class_id", F.coalesce("class_id", "doc_id")))
