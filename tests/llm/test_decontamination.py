"""Test spaced-seed contamination detection against a brute-force sliding-window comparison."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from rowhouse.llm import decontamination, queries
from rowhouse.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tests.llm import corpus
from tests.llm.corpus import document, make_df, generate_text
from tests.support.compare import assert_rows

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def overlap(text: str, items: list[str]) -> tuple[bool, int, list[int]]:
    words = text.split()
    matched_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(str.split, items)):
        for i in range(len(words) - 12):
            for j in range(len(item) - 12):
                if (
                    sum(a != b for a, b in zip(words[i : i + 13], item[j : j + 13]))
                    <= 2
                ):
                    matched_positions.update(range(i, i + 13))
                    matched_ids.add(item_id)
    return bool(matched_ids), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("filter_bits", [22, 1])
def test_overlaps_match_brute_force(spark, monkeypatch, as_if_large, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_ADDRESS_BITS", filter_bits)
    rng = random.Random(5)
    items = [generate_text(f"item {i}", 13 + 3 * i) for i in range(6)]
    texts = []
    for i in range(200):
        passage = rng.choice(items).split()[rng.randint(0, 3) :]
        for position in rng.sample(range(len(passage)), rng.randint(0, 6)):
            passage[position] = "changed"
        padding = (generate_text((i, side), rng.choice([0, 1, 9])) for side in "ab")
        texts.append(f" {' '.join(passage)} ".join(padding))
    docs = make_df(spark, map(document, range(len(texts)), texts))
    actual = find_contamination(
        docs, make_df(spark, enumerate(items), ITEMS_SCHEMA)
    ).collect()
    assert sorted(actual) == [
        (i, *overlap(text, items)) for i, text in enumerate(texts)
    ]
    assert 50 < sum(row.contaminated for row in actual) < 180


def test_matching_ignores_case_and_punctuation_and_requires_full_length_for_short_items(
    spark,
):
    long = generate_text("long", 20)
    short = generate_text("short", 9)
    tiny = generate_text("tiny", 4)
    items = [(1, long), (1, long), (None, short), (3, tiny), (4, None), (5, "")]
    contaminated = [
        document(1, long.upper().replace(" ", "”,\n")),
        document(2, f"so {short} then"),
    ]
    contaminated += [
        document(3, short.rpartition(" ")[0] + " changed"),
        document(4, tiny),
    ]
    clean = [
        document(5, short.rpartition(" ")[0]),
        document(6, tiny.rpartition(" ")[0] + " other"),
    ]
    clean += corpus.edge_case_documents()
    docs = corpus.with_conflicting_columns(
        make_df(spark, [*contaminated, *contaminated, *clean])
    )
    decontaminated_df = drop_contaminated(
        docs, corpus.with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA))
    )
    assert_rows(corpus.check_and_drop_conflicting_columns(decontaminated_df), clean)


def test_finds_all_complete_benchmark_items_in_sample(spark):
    items = [" ".join(text.split()) for _, text in corpus.sample_rows("benchmark")]
    expected = [
        (doc_id, any(item in " ".join(text.split()) for item in items))
        for doc_id, text, *_ in corpus.sample_rows("documents")
    ]
    actual = queries.benchmark_overlaps(spark, corpus.sample_folder())
    assert_rows(actual.select("doc_id", "contaminated"), expected)


def test_handles_empty_corpus_or_benchmark(spark):
    text = generate_text("text", 20)
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, text)], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    actual = find_contamination(
        make_df(spark, [document(1, text)]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert actual.collect() == [(1, False, 0, [])]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("######",))


def test_finds_short_items_and_reports_all_matching_item_ids(spark):
    # The benchmark items and their mutated copies are synthetic.
    items = {size: [f"s{size}w{i}" for i in range(size)] for size in range(1, 13)}
    cases = {}
    for size, item in items.items():
        for changed_positions in [
            set(),
            *({i, j} for i in range(size) for j in range(size)),
        ]:
            text = " ".join(
                "changed" if i in changed_positions else word
                for i, word in enumerate(item)
            )
            is_contaminated = len(changed_positions) <= (size >= 7)
            cases[text] = cases[f"so {text} then"] = (
                (size, [size]) if is_contaminated else (0, [])
            )
    passage = generate_text("shared", 20)
    cases[passage] = (20, [20, 21])
    benchmark = [
        *((i, " ".join(item)) for i, item in items.items()),
        (20, passage),
        (21, passage),
    ]
    docs = make_df(spark, map(document, range(len(cases)), cases))
    actual = find_contamination(docs, make_df(spark, benchmark, ITEMS_SCHEMA)).collect()
    assert [row[2:] for row in sorted(actual)] == list(cases.values())
