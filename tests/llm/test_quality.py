"""Tests for quality metrics against a Python reference, and per-language and source thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from rowhouse.llm import queries, sketches
from rowhouse.llm.quality import drop_low_quality, evaluate_quality
from tests.llm import corpus
from tests.llm.corpus import document, make_df, generate_text, split_words
from tests.support.compare import assert_rows


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def with_symbols(text: str) -> str:
    return text.replace(" ", "* ")


def test_metrics_match_reference_implementation(spark, tmp_path):
    edge_cases = ["a a a a a", "a a a a a a", "x\n\n\nx\nx \n<|>", "la " * 30_000]
    edge_cases.append(f"a b c d e {generate_text('exactly a fifth', 40)} a b c d e")
    rows = corpus.sample_rows("documents") + corpus.edge_case_documents()
    rows += [document(5000 + i, text) for i, text in enumerate(edge_cases)]
    result_df = queries.quality_verdicts(
        spark, corpus.write_documents(spark, tmp_path, rows)
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_rows(
        result_df.select("doc_id", *columns),
        [(row[0], *expected_metrics(row[1])) for row in rows],
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()

    kept_by_id = dict(
        result_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = corpus.sample_rows("labels")
    assert all(
        kept_by_id[doc_id] == quality
        for doc_id, quality, _ in labels
        if doc_id in kept_by_id
    )


def test_thresholds_are_per_peer_group_and_ignore_duplicates(spark):
    rows = [document(i, generate_text(i, 60)) for i in range(120)]
    rows += [
        document(200 + i, with_symbols(generate_text(i, 60)), source="code")
        for i in range(25)
    ]
    rows += [
        document(300 + i, with_symbols(generate_text("spam", 60))) for i in range(200)
    ]
    rows += [
        document(600, with_symbols(generate_text("lone", 60)), source="tiny"),
        document(601, generate_text("lone", 60), lang="xx", source="tiny"),
        document(602, generate_text("loud", 60).upper()),
        document(
            603,
            " ".join(f"{word} " * 4 for word in generate_text("stutter", 15).split()),
        ),
    ]
    rejected_df = evaluate_quality(make_df(spark, rows), min_peers=20).where("NOT kept")
    expected = {doc_id: ["symbols"] for doc_id in [*range(300, 500), 600]}
    expected |= {602: ["capitals"], 603: ["stutters"]}
    assert dict(rejected_df.select("doc_id", "outliers").collect()) == expected


def test_spread_uses_deciles_when_interquartile_range_is_narrow(spark):
    def with_capitals(seed: int, n: int) -> str:
        return f"{generate_text(seed, n).title()} {generate_text(-seed, 100 - n)}"

    rows = [document(i, with_capitals(i, 8 + i % 5)) for i in range(1, 100)]
    rows.append(document(100, with_capitals(100, 70)))
    rejected_df = evaluate_quality(make_df(spark, rows)).where("NOT kept")
    assert rejected_df.select("doc_id", "outliers").collect() == [(100, ["capitals"])]


def test_filter_preserves_valid_edge_case_rows(spark):
    rows = corpus.edge_case_documents()
    filtered_df = drop_low_quality(
        corpus.with_conflicting_columns(make_df(spark, rows))
    )
    assert_rows(
        corpus.check_and_drop_conflicting_columns(filtered_df),
        [row for row in rows if split_words(row[1])],
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_df(spark, [])).collect() == []


def test_merged_sketches_match_sketch_of_full_dataset(spark):
    rng = random.Random(1)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2700)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v double")
    df = df.selectExpr("*", "0 AS whole", "id % 7 AS part")
    merged_df = sketches.merge_sketches(
        sketches.build_sketches(df, ["whole", "part"], "v"), ["whole"]
    )
    assert_rows(merged_df, sketches.build_sketches(df, ["whole"], "v").collect())

    quantiles = {"a": 0.05, "b": 0.5, "c": 0.99}
    estimates = (
        sketches.estimate_quantiles(merged_df, ["whole"], quantiles)
        .select(*quantiles)
        .first()
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert list(estimates) == pytest.approx(exact, rel=sketches.RELATIVE_ERROR * 1.001)
