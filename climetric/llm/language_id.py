"""Language identification by compression: the language whose dictionary packs a text best.

Each language gets a zstandard raw-content dictionary of sample texts. A text is compressed
with every dictionary, a long one in blocks, so that its length does not hide the difference; the smallest result names the language, and a narrow lead over the runner-up
is a rejection.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
BLOCK = 1 << 16  # bytes compressed at once; a dictionary helps only near the start
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def plain(text: str) -> str:
    """Lower-case letters, with one space for whatever stands between them; empty if there is no letter."""
    return NOT_LETTERS.sub(" ", text.lower()) if LETTER.search(text) else ""


def learn_languages(labelled: DataFrame, dictionary_bytes: int = 110_000,
                    total_bytes: int = 16_000_000) -> dict[str, bytes]:
    """Dictionaries by language, the most frequent language first.

    Args:
        labelled: ``text, lang``; rows in which either is null are left out.
        dictionary_bytes: size of a dictionary. Different texts are drawn by a hash until about three
            times as much is at hand, so the labelled sample is bounded whatever the table's size, and
            copies of a text neither crowd it nor keep their language out.
        total_bytes: bound of all dictionaries together; many languages get smaller ones.
    """
    rows = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).dropna()
    sizes = (rows.groupBy("lang", "hash").agg(F.max(F.octet_length("text")).alias("bytes"))
             .groupBy("lang").agg(F.count("hash").alias("n"), F.sum("bytes").alias("bytes")))
    sizes = sorted(sizes.collect(), key=lambda r: (-r["n"], r["lang"]))  # a row for each language
    if not sizes:
        return {}
    want = min(dictionary_bytes, total_bytes // len(sizes))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (
        r["lang"], min(1.0, max(3 * want / max(r["bytes"], 1), 20 / r["n"])))])
    draw = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    sample = (rows.where(draw < F.element_at(share, F.col("lang")))
              .groupBy("lang", "hash", draw.alias("draw")).agg(F.max(F.substring("text", 1, want)).alias("text")))
    texts: dict[str, list[str]] = {r["lang"]: [] for r in sizes}
    for r in sorted(sample.collect(), key=lambda r: (r["draw"], r["text"])):
        texts[r["lang"]].append(plain(r["text"]))
    return {lang: "\n".join(t).encode()[:want] for lang, t in texts.items() if t}


PREDICTED = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
             T.StructField("accepted", T.BooleanType())]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], level: int = 9,
                       min_margin: float = 0.002) -> DataFrame:
    """``docs`` with lang_pred, score and accepted.

    Args:
        docs: rows with ``text``; all columns are kept, but for earlier ones of the added names.
        dictionaries: from ``learn_languages``.
        min_margin: share by which the best size must beat the second best to be accepted.

    ``lang_pred`` is ``und`` with score 0, and rejected, for a null text, one without a letter, or
    when no language is known. Equal sizes go to the more frequent language and are rejected. The
    score rises with the margin and reaches 1 where the best dictionary leaves nothing to store.
    """
    known = docs.drop(*[f.name for f in PREDICTED])
    schema = T.StructType(known.schema.fields + PREDICTED)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for lang, content in dictionaries.items():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=level)
            packers.append((lang, zstandard.ZstdCompressor(level=level, dict_data=data, write_checksum=False,
                                                           write_content_size=False, write_dict_id=False)))

        def one(text: str | None) -> tuple[str, float, bool]:
            letters = plain(text or "").strip().encode()
            if not letters or not packers:
                return UNDETERMINED, 0.0, False
            blocks = [letters[k:k + BLOCK] for k in range(0, len(letters), BLOCK)]
            found = sorted((sum(len(packer.compress(b)) for b in blocks), k) for k, (_, packer) in enumerate(packers))
            margin = 1 - found[0][0] / found[1][0] if len(found) > 1 else 1.0
            return packers[found[0][1]][0], margin, margin >= min_margin

        for batch in batches:
            # one text at a time: long texts must not stand in memory together as Python strings
            langs, scores, accepted = zip(*(one(t.as_py()) for t in batch.column("text"))) if batch.num_rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], schema.names)

    return known.mapInArrow(identify, schema)


def in_fold(doc_id: Column, fold: int, folds: int = 3) -> Column:
    """Whether a document belongs to a fold by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, from dictionaries of two thirds of the documents.

    ``held_out`` marks the third that gave no training text, for measuring accuracy.
    """
    held_out = in_fold(F.col("doc_id"), 1)
    return identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
