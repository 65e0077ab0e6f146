"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` reads ``documents`` from the folder and passes them through ``STAGES``. Each
stage is written as Parquet and read again by the next, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.llm.decontamination import find_benchmark_passages
from climetric.llm.language_id import identify_languages, learn_languages
from climetric.llm.ngram_join import join_near_duplicates
from climetric.llm.packing import packing_report
from climetric.llm.secret_scans import find_secrets, labelled_strings, redact_secrets, train_ratio
from climetric.session import job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; lang becomes the one found."""
    found = identify_languages(docs, learn_languages(docs)).where("accepted")
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates."""
    kept = join_near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark item or a close paraphrase of one."""
    leaks = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    found = redact_secrets(find_secrets(docs, train_ratio(labelled_strings(docs))))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the pieces of all documents."""
    return packing_report(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns what the last one gives."""
    out, docs = job_dir(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/stage={k}")
        docs = spark.read.parquet(f"{out}/stage={k}")
    return docs
