"""Prepare a document table for training: judge, deduplicate, decontaminate, mix, and encode it.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from ``folder``.  Every stage
works on all that the stage before it kept and is written to shared storage before the next one starts,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import decontaminate, mixing, quality, simhash, token_files
from quarry.sinks.tables import stage
from quarry.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return decontaminate.without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that each source comes near its target share; some repeat, some stay out."""
    return mixing.dealt_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents in the order of the mix, and per document what the files hold."""
    return token_files.encode_documents(docs, sharded=True)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
