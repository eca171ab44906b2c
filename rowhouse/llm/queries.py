"""Queries that run each operator with its default settings on the full corpus in a data directory.

The directory contains the Parquet tables ``documents`` (``doc_id, text, lang, source``), ``labels``
(``doc_id, toxic``) and ``benchmark`` (``item_id, text``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowhouse.llm import spans
from rowhouse.llm.decontamination import find_contamination
from rowhouse.llm.documents import read_documents, read_table
from rowhouse.llm.near_duplicates import find_near_duplicates
from rowhouse.llm.packing import pack_documents
from rowhouse.llm.personal_data import DETECTORS, find_personal_data
from rowhouse.llm.quality import evaluate_quality
from rowhouse.llm.repeated_lines import cut_repeated_lines
from rowhouse.llm.secrets import GENERIC_RULES, find_secrets
from rowhouse.llm.sharding import assign_shards
from rowhouse.llm.tokens import Tokenizer
from rowhouse.llm.toxicity import score_toxicity

N_SHARDS = 40

_IS_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail result and outlier signals."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.selectExpr(
        "* EXCEPT (doc, outliers)", "array_join(outliers, ',') AS outliers"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate component."""
    return find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines from each text and list them as ``first:last:source id``."""
    formatted_run = (
        "concat_ws(':', string(r.first_line), string(r.last_line), string(r.source_id))"
    )
    return cut_repeated_lines(read_documents(spark, data_dir)).selectExpr(
        "row.doc_id",
        "text",
        "n_cut_lines",
        f"array_join(transform(runs, r -> {formatted_run}), ',') AS runs",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping word count and benchmark item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "* EXCEPT (item_ids)",
        "array_join(CAST(item_ids AS array<string>), ',') AS item_ids",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of personal data and disclosing terms in each document."""
    detected = find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(detected, [detector.kind for detector in DETECTORS])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, tokens and keys in each document."""
    detected = find_secrets(read_documents(spark, data_dir))
    return _build_span_report(detected, [rule.kind for rule in GENERIC_RULES])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with its neighbours as ``id:label:similarity``.

    Labels for 20% of the documents are held out for evaluation.
    """
    train_labels = read_table(spark, data_dir, "labels").where(f"NOT ({_IS_HELD_OUT})")
    formatted_neighbour = (
        "format_string('%d:%d:%.3f', e.doc_id, int(e.toxic), e.similarity)"
    )
    return score_toxicity(read_documents(spark, data_dir), train_labels).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        f"array_join(transform(evidence, e -> {formatted_neighbour}), ',') AS evidence",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest, with sizes and checksums, for a shuffle into shards of equal row counts.

    Each size includes 16 bytes of framing. ``grown_shard`` is always null because adding a shard
    reassigns all rows.
    """
    manifest = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(manifest, N_SHARDS).selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
        "row_number",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's training sequence and its position in that sequence.

    A sequence never contains two documents from the same near-duplicate group.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return pack_documents(
        docs, Tokenizer(spark), groups=find_near_duplicates(docs)
    ).drop("doc")


def _build_span_report(detected: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the ``base_kinds`` spans, plus a list of all spans."""
    counts = (
        f"bigint(size({spans.filter_by_kind('spans', [kind])})) AS n_{kind}"
        for kind in base_kinds
    )
    digest = f"sha2({spans.format_spans(spans.filter_by_kind('spans', base_kinds))}, 256) AS base_sha256"
    return detected.selectExpr(
        "doc_id", *counts, digest, f"{spans.format_spans('spans')} AS spans"
    )
