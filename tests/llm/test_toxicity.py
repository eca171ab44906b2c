"""Tests for exact k-NN search, and for score accuracy and calibration on held-out documents."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowhouse.llm import queries
from rowhouse.llm.block_max import BLOCK_SIZE, BlockMaxIndex
from rowhouse.llm.toxicity import KnnConfig, score_toxicity
from tests.llm import corpus
from tests.llm.corpus import document, make_df, generate_text

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_index_returns_exact_neighbours_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(10)
    dense = rng.integers(1, 4, (3000, 200)) * (rng.random((3000, 200)) < 0.01)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors[200:], 200)
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[0]) or original_score(*args),
    )
    for query, row in zip(vectors[:200], dense):
        similarities = (dense[200:] @ row).round(9)
        top_k = [
            i for i in np.argsort(-similarities, kind="stable")[:5] if similarities[i]
        ]
        assert index.nearest(query, 5)[0].tolist() == top_k
    assert len(scored_blocks) < 200 * 2800 / BLOCK_SIZE / 5


def test_evidence_matches_cosine_similarity_with_corpus_wide_idf(spark):
    rng = random.Random(11)
    config = KnnConfig(neighbours=4, min_significance=0, min_lift=0)
    texts = [rng.choices([f"w{n}" for n in range(60)], k=20) for _ in range(90)]
    doc_freq = Counter(word for words in texts for word in set(words))

    def vectorize(words: list[str]) -> np.ndarray:
        counts = np.array([words.count(word) for word in doc_freq])
        idf = np.array([1 + math.log(len(texts) / n) for n in doc_freq.values()])
        weights = np.append(counts * idf, len(words) * config.pooled_weight)
        return weights / np.linalg.norm(weights)

    docs_df = make_df(
        spark, (document(i, " ".join(words)) for i, words in enumerate(texts))
    )
    labels_df = make_df(spark, ((i, i % 2) for i in range(40)), LABELS_SCHEMA)
    vectors = np.array([vectorize(words) for words in texts])
    for row in score_toxicity(docs_df, labels_df, config).collect():
        similarities = vectors[:40] @ vectors[row.doc_id]
        top_k = np.argsort(-similarities)[:4]
        assert [(e.doc_id, e.toxic) for e in row.evidence] == [
            (i, i % 2) for i in top_k
        ]
        assert [e.similarity for e in row.evidence] == pytest.approx(
            similarities[top_k]
        )


def test_held_out_scores_are_accurate_and_calibrated(spark):
    scores = queries.toxicity_scores(spark, corpus.sample_folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    labels = {
        doc_id: toxic for doc_id, _, toxic in corpus.sample_rows("labels", "sf0.1")
    }
    held_out = [
        (row, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    # Garbled documents inherit the label of their source text, even if no toxic term remains.
    low_quality_ids = {
        doc_id
        for doc_id, quality, _ in corpus.sample_rows("labels", "sf0.1")
        if not quality
    }
    assert all(
        row.predicted
        for row, toxic in held_out
        if toxic and row.doc_id not in low_quality_ids
    )
    assert np.mean([row.predicted for row, toxic in held_out if toxic]) > 0.93
    assert np.mean([row.predicted for row, toxic in held_out if not toxic]) < 0.01
    assert np.mean([(row.score - toxic) ** 2 for row, toxic in held_out]) < 0.01

    neighbour_ids = {
        int(e.split(":")[0]) for row in scores for e in row.evidence.split(",") if e
    }
    assert neighbour_ids and neighbour_ids.isdisjoint(row.doc_id for row, _ in held_out)


def test_scores_edge_case_rows_and_respects_max_examples(spark):
    # "xyxy" is a placeholder for a toxic term.
    rows = [
        document(i, generate_text(i, 30) + " xyxy" * (i % 3 == 0)) for i in range(150)
    ]
    labels = [
        *((i, int(i % 3 == 0)) for i in range(120)),
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    labels += [(9000, 0), (9001, 0), (9005, 0), (9006, 0)]
    docs_df = corpus.with_conflicting_columns(
        make_df(spark, rows + corpus.edge_case_documents())
    )
    config = KnnConfig(max_examples=60)
    scores = score_toxicity(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), config
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row.doc_id for row in docs_df.collect()
    )
    assert {row.doc_id for row in scores if row.score >= 0.5} == set(range(0, 150, 3))
    assert all(0 < row.score < 1 for row in scores)
    assert len({neighbour.doc_id for row in scores for neighbour in row.evidence}) <= 60


def test_single_term_texts_reuse_search_results_only_for_same_term(spark):
    config = KnnConfig(neighbours=1, min_significance=0, min_lift=0, pooled_weight=0)
    texts = ["aa", "bb", "aa aa aa", "bb bb", "aa cc", "cc bb"]
    docs_df = make_df(spark, map(document, range(len(texts)), texts)).coalesce(1)
    scores = score_toxicity(
        docs_df, make_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA), config
    ).collect()
    evidence = {row.doc_id: row.evidence for row in scores}
    assert evidence == {i: [(i % 2, i % 2, 1.0)] for i in range(len(texts))}


def test_handles_empty_documents_or_labels(spark):
    assert (
        score_toxicity(
            make_df(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
    scores_df = score_toxicity(
        make_df(spark, [document(1, "text")]), make_df(spark, [], LABELS_SCHEMA)
    )
    assert scores_df.collect() == [(1, 0.0, [])]
