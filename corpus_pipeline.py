"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the
``documents`` table and ``folder`` holds the tables that a stage learns from or
compares with, and returns what goes on. ``run`` applies them in order and stores
what each stage returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.llm import decontamination, exact_dedup, jaccard_join, language, packing
from vitalgrid.llm.storage import read_table, stored

#: Cosine below which a text with enough letters is like no language; chance alone gives about 0.03.
MIN_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out texts without a letter and texts that are like no known language."""
    profiles = language.learn(docs.select("doc_id", "text", "lang"))
    return language.keep_identified(docs, profiles, MIN_SCORE)


def keep_different_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts that share most runs of five words."""
    return jaccard_join.drop_near_duplicates(docs, shingle=5, threshold=80)


def keep_unseen_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out texts that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the remaining texts into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_different_texts),
    ("near-duplicate removal", keep_dissimilar_texts),
    ("benchmark decontamination", keep_unseen_texts),
    ("packing", pack_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the training sequences made from the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
