"""Text jobs over a folder of Parquet tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from climetric.llm.collocations import find_collocations
from climetric.llm.decontamination import find_benchmark_passages
from climetric.llm.language_id import language_report
from climetric.llm.ngram_join import join_near_duplicates
from climetric.llm.packing import packing_report
from climetric.llm.pii_surrogates import replace_personal_data
from climetric.llm.quality_rules import judge_quality
from climetric.llm.repeated_passages import repeated_passages_report
from climetric.llm.secret_scans import secret_report
from climetric.llm.warc import archive_report


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pii_surrogates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced.

    The key is ``key``, else the environment variable SURROGATE_KEY, else a new one that nobody knows.
    """
    key = key or os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return replace_personal_data(table(spark, folder, "documents").select("doc_id", "text"), key)


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(table(spark, folder, "documents"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into full training sequences."""
    return packing_report(table(spark, folder, "documents"))


def warc_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return archive_report(table(spark, folder, "pages"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language_report(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return join_near_duplicates(table(spark, folder, "documents"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages removed from every document because they stand earlier in the corpus."""
    return repeated_passages_report(table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(table(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases that stand together more often than apart, the best of each language."""
    return find_collocations(table(spark, folder, "documents"))
