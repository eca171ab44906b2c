"""Test that each pipeline stage removes exactly the content it targets."""

from __future__ import annotations

import corpus_pipeline
from rowhouse.storage.workspace import materialize
from tests.llm import corpus
from tests.llm.corpus import document, make_df, generate_text, split_words
from tests.llm.test_decontamination import ITEMS_SCHEMA
from tests.support.compare import assert_rows


def test_each_stage_produces_expected_rows_including_edge_cases(spark, tmp_path):
    passage = generate_text("passage", 60)
    item = generate_text("item", 20)
    long_line = generate_text("long line", 4000)
    clean = [
        document(i, generate_text(i, 50), source=f"site{i % 5}") for i in range(30)
    ]
    clean += [
        document(30, f"{generate_text(30, 20)}\n{passage}"),
        document(31, long_line),
    ]
    clean += [row for row in corpus.edge_case_documents() if split_words(row[1])]
    low_quality = [document(40, generate_text(40, 50).replace(" ", "### "))]
    low_quality += [
        row for row in corpus.edge_case_documents() if not split_words(row[1])
    ]
    partial_duplicate = document(41, f"{passage}\n{generate_text(41, 20)}")
    trimmed = document(41, generate_text(41, 20))
    exact_duplicate = document(42, generate_text(0, 50))
    near_duplicate = document(43, f"{long_line} more")
    contaminated = document(44, f"{generate_text(44, 20)} {item}")
    make_df(spark, [(1, item)], ITEMS_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    expected_by_stage = [
        [*clean, partial_duplicate, exact_duplicate, near_duplicate, contaminated],
        [*clean, trimmed, near_duplicate, contaminated],
        [*set(clean), trimmed, contaminated],
        [*set(clean), trimmed],
    ]
    docs = corpus.with_conflicting_columns(
        make_df(spark, expected_by_stage[0] + low_quality)
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert_rows(corpus.check_and_drop_conflicting_columns(docs), expected)
    packed_df = (
        pack(spark, docs, str(tmp_path)).where("token_start = 0").select("doc_id")
    )
    assert_rows(packed_df, [row[:1] for row in expected_by_stage[-1]])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, [], ITEMS_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert (
        corpus_pipeline.run(
            spark, corpus.write_documents(spark, tmp_path, [])
        ).collect()
        == []
    )
