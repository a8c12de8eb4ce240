"""A training corpus from raw documents, in stages that each narrow what the last one kept.

Every stage is a function of ``(spark, docs, tables_dir)``. Its result is written as Parquet and read again
as the next stage's ``docs``. Stages that filter return the columns of ``documents``; the last returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.config import broadcast_if_small
from sparklift.llm import byte_pairs, decontamination, near_duplicates, quality_classifier, quality_rules
from sparklift.llm.storage import stored


def follow_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that fail no rule of the current quality policy."""
    return quality_rules.passing(docs, "web-1")


def classify_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, learned from ``labels``, predicts to be good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~quality_classifier.held_out())
    everything = spark.read.parquet(f"{tables_dir}/documents.parquet")
    weights = quality_classifier.fit(quality_classifier.labelled_texts(everything, labels), "doc_id", "text", "quality")
    return quality_classifier.predicted_good(docs, weights)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a stored key for every row, and the key's name: ids can be null or repeat.

    Keys are in the order of ``doc_id``, nulls last, and of the rows where ids are equal.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    ordered = docs.withColumn(key, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), key)
    return stored(ordered.withColumn(key, F.monotonically_increasing_id()), "keyed-documents"), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    keyed, key = with_row_keys(docs)
    copies = broadcast_if_small(near_duplicates.near_duplicates(keyed, key).where("NOT kept").select(key))
    return keyed.join(copies, key, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that contain no item of ``benchmark``; items under five words are everyday phrases and don't count."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    keyed, key = with_row_keys(docs)
    leaks = broadcast_if_small(decontamination.contained_items(keyed, benchmark, key, least_words=5).select(key).distinct())
    return keyed.join(leaks, key, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))


STAGES = [
    ("quality rules", follow_rules),
    ("quality classifier", classify_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table: ``doc_id`` and ``tokens`` of the documents that stay."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
