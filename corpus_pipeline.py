"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. Every stage except the last preserves the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowhouse.llm.decontamination import drop_contaminated
from rowhouse.llm.documents import read_table
from rowhouse.llm.near_duplicates import drop_near_duplicates
from rowhouse.llm.packing import pack_documents
from rowhouse.llm.quality import drop_low_quality
from rowhouse.llm.repeated_lines import drop_repeated_lines
from rowhouse.llm.tokens import Tokenizer
from rowhouse.operators.frames import ensure_min_partitions
from rowhouse.storage.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers in their language and source."""
    return drop_low_quality(ensure_min_partitions(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(ensure_min_partitions(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=4, max_distance=4
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and a position within it."""
    return pack_documents(ensure_min_partitions(docs), Tokenizer(spark)).drop("doc")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
