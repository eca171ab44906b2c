"""Test that sequence packing picks the best-fit compatible bin and preserves every token."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowhouse.llm import packing as packing_module
from rowhouse.llm import queries
from rowhouse.llm.packing import (
    PackingConfig,
    pack_best_fit,
    pack_documents,
    build_packed_sequences,
)
from rowhouse.llm.tokens import Tokenizer
from tests.llm import corpus
from tests.llm.corpus import document, make_df, generate_text
from tests.support.compare import assert_rows
from tests.support.plans import capture_input_frames, operator_metrics


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


@pytest.mark.parametrize("max_per_source", [1, 2, None])
def test_assigns_each_chunk_to_best_fit_compatible_bin(max_per_source):
    rng = random.Random(12)
    chunks = [
        (
            rng.randint(1, 30),
            rng.choice([*"aaabcd", None]),
            rng.choice([*range(40), None]),
        )
        for _ in range(400)
    ]
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidate_loads = {
            bin_id: sum(chunk[0] for chunk in bin_chunks)
            for bin_id, bin_chunks in enumerate(bins)
            if sum(chunk[0] for chunk in bin_chunks) + size <= 50
            and (cluster is None or all(chunk[2] != cluster for chunk in bin_chunks))
            and (
                source is None
                or sum(c[1] == source for c in bin_chunks) < (max_per_source or 99)
            )
        }
        bin_id = max(candidate_loads, key=candidate_loads.get, default=len(bins))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, candidate_loads.get(bin_id, 0)))
    assert (
        list(pack_best_fit(*zip(*chunks), PackingConfig(50, max_per_source)))
        == expected
    )


def test_per_word_token_count_matches_full_text_encoding(spark, tokenizer):
    rng = random.Random(13)
    fragments = [*"  \n\n\t\x1c\x85  ​'.1é\U0001f600", "'s", "word", "<|endoftext|>"]
    rows = corpus.sample_rows("documents", "sf0.001") + corpus.edge_case_documents()
    rows += [document(i, "".join(rng.choices(fragments, k=12))) for i in range(3000)]
    text = F.col("text")
    mismatched_df = make_df(spark, rows).where(
        tokenizer.count(text) != F.size(tokenizer.encode(text))
    )
    assert mismatched_df.collect() == []


def test_token_count_is_exact_for_unicode_whitespace_and_invalid_utf8(spark, tokenizer):
    # The texts are synthetic, and some are deliberately invalid UTF-8.
    rng = random.Random(14)
    whitespace = [
        chr(code_point).encode()
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *[b" ", b"\n", b"word", b"\0", b"\xe2\x80", b"\x85", b"'"] * 3,
    ]
    rows = [(b"".join(rng.choices(fragments, k=n % 12)),) for n in range(3000)]
    df = spark.createDataFrame(rows, "raw binary")
    text = F.col("raw").cast("string")
    assert (
        df.where(tokenizer.count(text) != F.size(tokenizer.encode(text))).collect()
        == []
    )


def test_cluster_join_does_not_shuffle_text(spark, as_if_large, monkeypatch):
    texts = [generate_text(i % 4, 5000) for i in range(8)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    docs = docs.selectExpr("*", "string(doc_id) AS source")
    monkeypatch.setattr(queries, "read_documents", lambda *_: docs)
    materialized_dfs = capture_input_frames(
        monkeypatch, packing_module, "materialize_measured"
    )
    chunks = queries.packed_pieces(spark, "")
    shuffle_bytes = sum(
        sum(operator_metrics(df, "dataSize")) for df in [*materialized_dfs, chunks]
    )
    assert 0 < shuffle_bytes < sum(map(len, texts)) / 10


def test_packs_sample_with_high_utilization_and_no_conflicts(spark):
    texts = {row[0]: row[1] for row in corpus.sample_rows("documents")}
    bins = defaultdict(list)
    for chunk in queries.packed_pieces(spark, corpus.sample_folder()).collect():
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        assert (
            len({c.source for c in bin_chunks})
            == len({texts[c.doc_id] for c in bin_chunks})
            == len(bin_chunks)
        )
    bin_loads = [
        sum(chunk.n_tokens for chunk in bin_chunks) for bin_chunks in bins.values()
    ]
    assert max(bin_loads) <= 2048 and sum(bin_loads) > 0.98 * 2048 * len(bins)


def test_near_duplicates_from_different_sources_are_packed_separately(spark, tmp_path):
    text = generate_text("near copy", 40)
    texts = [
        text,
        text.capitalize(),
        text.replace(" ", "\n"),
        generate_text("other", 40),
        None,
    ]
    rows = [
        document(i, doc_text, source=f"site{i}") for i, doc_text in enumerate(texts)
    ]
    rows += [rows[1], document(None, f"{text} ", source=None)]
    chunks = queries.packed_pieces(
        spark, corpus.write_documents(spark, tmp_path, rows)
    ).collect()
    assert_rows([(chunk.doc_id,) for chunk in chunks], [row[:1] for row in rows])
    bin_ids = [chunk.bin_id for chunk in chunks if chunk.doc_id not in (3, 4)]
    assert len(set(bin_ids)) == len(bin_ids) == len({chunk.bin_id for chunk in chunks})


def test_packed_sequences_preserve_all_tokens(spark, tokenizer):
    rows = corpus.edge_case_documents() + [
        document(i, generate_text(i % 9, 5), source=None) for i in range(90)
    ]
    docs = make_df(spark, rows)
    config = PackingConfig(capacity=100, lot_size=50)
    placements = pack_documents(
        corpus.with_conflicting_columns(docs), tokenizer, config
    )
    chunks = placements.collect()
    assert_rows(pack_documents(docs.repartition(5), tokenizer, config), chunks)

    expected = []
    for doc_id, tokens in docs.select(
        "doc_id", tokenizer.encode(F.col("text"))
    ).collect():
        tokens_with_eos = (*tokens, tokenizer.end_of_text)
        expected += [
            (doc_id, i, tokens_with_eos[i : i + 100])
            for i in range(0, len(tokens_with_eos), 100)
        ]
    bins = {
        row.bin_id: row
        for row in build_packed_sequences(docs, placements, tokenizer).collect()
    }
    actual = [
        (
            c.doc_id,
            c.token_start,
            tuple(bins[c.bin_id].tokens[c.bin_offset :][: c.n_tokens]),
        )
        for c in chunks
    ]
    assert_rows(actual, expected)
    assert all(c.bin_offset in bins[c.bin_id].starts for c in chunks)
    assert sum(len(row.tokens) for row in bins.values()) == sum(
        c.n_tokens for c in chunks
    )


def test_supports_custom_cluster_column(spark, tokenizer):
    docs = make_df(
        spark, [document(i, generate_text(i, 3), lang=str(i % 2)) for i in range(10)]
    )
    packed_df = pack_documents(
        docs, tokenizer, PackingConfig(max_per_source=None, cluster_column="lang")
    )
    assert [row[1] for row in packed_df.groupBy("bin_id").count().collect()] == [2] * 5


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(make_df(spark, []), tokenizer).collect() == []
