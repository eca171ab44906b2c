"""Tests that shuffling is a deterministic permutation with computable shard and slot assignments."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowhouse.llm import queries
from rowhouse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import document, make_df
from tests.support.compare import assert_rows
from tests.support.session import settings


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.invert(positions), indices)


def test_permutation_is_uncorrelated_with_input_and_across_seeds():
    indices = np.arange(10_000)
    orderings = [
        indices,
        *(FeistelPermutation(10**12, seed).apply(indices) for seed in (0, 1)),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05


def test_shard_and_slot_match_permuted_row_number(spark, tmp_path):
    rows = corpus.sample_rows("documents") + corpus.edge_case_documents()
    result_df = queries.shard_assignments(
        spark, corpus.write_documents(spark, tmp_path, rows)
    )
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]
    assert_rows(result_df.select("doc_id", "size", "text_crc32"), expected)

    ids = sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    positions = FeistelPermutation(len(rows)).apply(np.arange(len(rows))).tolist()
    assignments = [
        (doc_id, *divmod(position, 40)) for doc_id, position in zip(ids, positions)
    ]
    assert_rows(result_df.select("doc_id", "slot", "shard"), assignments)


def test_assignment_of_ties_and_duplicates_is_independent_of_partitioning(spark):
    rows = [document(i % 3, str(i % 20)) for i in range(200)]
    docs_df = corpus.with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "'old' AS shard"
    )
    baseline_df = assign_shards(docs_df, 7)
    assert baseline_df.columns == [*docs_df.columns[:-1], "row_number", "shard", "slot"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        repartitioned_df = assign_shards(docs_df.repartition(5), 7)
    assert_rows(baseline_df.drop("meta"), repartitioned_df.drop("meta").collect())


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    assigned_df = assign_shards(
        make_df(spark, [document(i, "text") for i in range(300)]), 3
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_shards(assigned_df, tmp_path / "shards")
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(100))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_df(spark, []), 4).collect() == []
