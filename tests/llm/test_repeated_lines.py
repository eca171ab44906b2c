"""Tests for suffix ranks, longest repeats and line deduplication against a brute-force search."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from os.path import commonprefix

from rowhouse.llm import queries, suffix_array
from rowhouse.llm.repeated_lines import cut_repeated_lines, drop_repeated_lines
from tests.llm import corpus
from tests.llm.corpus import document, make_df, generate_text, split_words
from tests.support.compare import assert_rows


def longest_repeats(sequences: list[list]) -> dict[tuple[int, int], int]:
    seen_suffixes, lengths = defaultdict(list), {}
    for doc, sequence in enumerate(sequences):
        for offset, symbol in enumerate(sequence):
            suffix = sequence[offset:]
            if seen_suffixes[symbol]:
                lengths[doc, offset] = max(
                    len(commonprefix([suffix, prev])) for prev in seen_suffixes[symbol]
                )
            seen_suffixes[symbol].append(suffix)
    return lengths


def expected_deduplicated_texts(
    texts: list[str], min_words: int, min_copies: int
) -> list[str]:
    doc_lines = [text.split("\n") for text in texts]
    nonblank_indices = [
        [i for i, line in enumerate(lines) if split_words(line)] for lines in doc_lines
    ]
    sequences = [
        [lines[i].strip(" \t\v\f\r") for i in indices]
        for lines, indices in zip(doc_lines, nonblank_indices)
    ]
    removed_indices = [set() for _ in texts]
    line_counts = Counter(line for sequence in sequences for line in sequence)
    for (doc, offset), length in longest_repeats(sequences).items():
        run = sequences[doc][offset : offset + length]
        if len(split_words(" ".join(run))) < min_words:
            length = next(
                (i for i, line in enumerate(run) if line_counts[line] < min_copies),
                length,
            )
        if length:
            removed_indices[doc].update(
                range(
                    nonblank_indices[doc][offset],
                    nonblank_indices[doc][offset + length - 1] + 1,
                )
            )
    return [
        "\n".join(line for i, line in enumerate(lines) if i not in removed)
        for lines, removed in zip(doc_lines, removed_indices)
    ]


def test_ranks_and_repeats_are_exact_across_blocks(spark, folder, monkeypatch):
    monkeypatch.setattr(suffix_array, "BLOCK_RANKS", 16)
    monkeypatch.setattr(suffix_array, "BLOCK_FAN_IN", 8)
    rng = random.Random(3)
    sequences = [
        rng.choices(range(3), [6, 2, 1], k=rng.randint(1, 15)) for _ in range(70)
    ]
    sequences += [[0] * 15, [0, 1] * 4, [0, 1] * 4, sequences[5], [7]]
    rows = [
        (doc, offset, s)
        for doc, sequence in enumerate(sequences)
        for offset, s in enumerate(sequence)
    ]
    symbols_expr = (
        f"transform(sequence, s -> struct((s - 1) * {2**60} AS hash1)) AS symbols"
    )
    segments_df = spark.createDataFrame(
        enumerate(sequences), "doc int, sequence array<bigint>"
    )
    segments_df = segments_df.selectExpr("doc", "0 AS at", symbols_expr)
    suffixes_df, count = suffix_array.sort_suffixes(segments_df, folder)
    sorted_suffixes = sorted(sequences[doc][offset:] for doc, offset, _ in rows)
    ranks = [
        (doc, offset, bisect_left(sorted_suffixes, sequences[doc][offset:]))
        for doc, offset, _ in rows
    ]
    assert_rows(suffixes_df.select("doc", "at", "rank"), ranks)

    repeats = suffix_array.find_longest_repeats(suffixes_df, count, folder).collect()
    expected = [
        (*position, length) for position, length in longest_repeats(sequences).items()
    ]
    assert_rows([row[:3] for row in repeats], expected)
    for doc, offset, length, source in repeats:
        source_offset = bytes(sequences[source]).find(
            bytes(sequences[doc][offset : offset + length])
        )
        assert source_offset >= 0 and (source, source_offset) < (doc, offset)


def test_deduplicated_texts_match_brute_force_search(spark, tmp_path):
    rng = random.Random(4)
    line_pool = [
        "",
        " ",
        "}",
        "end if",
        " end if\r",
        "a b c",
        generate_text("one", 5),
        generate_text("two", 9),
    ]
    texts = [row[1] for row in sorted(corpus.sample_rows("documents", "sf0.001"))]
    texts += [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))) for _ in range(150)
    ]
    data_dir = corpus.write_documents(
        spark, tmp_path, map(document, range(len(texts)), texts)
    )
    result_df = queries.texts_without_repeated_lines(spark, data_dir)
    assert_rows(
        result_df.select("doc_id", "text"),
        enumerate(expected_deduplicated_texts(texts, 8, 4)),
    )


def test_removes_entire_maximal_run_and_reports_its_source(spark, as_if_large):
    long_line = generate_text("passage", 60)
    rows = [
        document(1, f"{long_line}\nother"),
        document(2, f"{{\n{long_line}\n}}"),
        document(3, f"intro\n{{\n\n{long_line}\n}}\noutro\n}}"),
    ]
    actual = (
        cut_repeated_lines(make_df(spark, rows))
        .select("row.doc_id", "text", "runs")
        .collect()
    )
    assert sorted(actual) == [
        (1, rows[0][1], []),
        (2, "{\n}", [(1, 1, 1)]),
        (3, "intro\noutro\n}", [(1, 4, 2)]),
    ]


def test_removes_frequent_short_footer_and_keeps_rare_short_lines(spark, as_if_large):
    footer = "All rights reserved.\n\nContact us"
    rows = [
        document(i, f"{generate_text(i, 9)}\n{footer}\nPart {i // 2}") for i in range(6)
    ]
    result_df = cut_repeated_lines(make_df(spark, rows + [rows[5]] * 3))
    expected = [
        (i, f"{generate_text(i, 9)}\nPart {i // 2}", [1], [3])
        for i in (1, 2, 3, 4, 5, 5, 5, 5)
    ]
    actual = result_df.select(
        "row.doc_id", "text", "runs.first_line", "runs.last_line"
    ).collect()
    assert sorted(actual) == [(0, rows[0][1], [], []), *expected]


def test_keeps_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    edge_cases = corpus.edge_case_documents()
    duplicates = [
        document(9100, generate_text("no language", 40)),
        document(None, edge_cases[-1][1] + "\nown"),
    ]
    result_df = drop_repeated_lines(
        corpus.with_conflicting_columns(make_df(spark, edge_cases + duplicates))
    )
    assert_rows(
        corpus.check_and_drop_conflicting_columns(result_df),
        [*edge_cases, document(None, "own")],
    )


def test_empty_input_returns_no_rows(spark):
    assert cut_repeated_lines(make_df(spark, [])).collect() == []
