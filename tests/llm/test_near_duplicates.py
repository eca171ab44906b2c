"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest
import xxhash

from rowhouse.llm import gray_index, queries
from rowhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import corpus
from tests.llm.corpus import document, make_df, generate_text, split_words
from tests.support.compare import assert_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def pairs_within_hamming_distance(
    values: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def clustered_fingerprints() -> set[int]:
    """Generate scattered fingerprints, chains with steps of 1-6 bit flips, and one dense cluster."""
    rng = random.Random(2)

    def random_bitmask(n_bits: int, positions: range) -> int:
        return sum(1 << bit for bit in rng.sample(positions, n_bits))

    values = {
        0,
        2**63,
        2**64 - 1,
        *(random_bitmask(5, range(0, 64, 3)) for _ in range(300)),
    }
    for _ in range(80):
        value = rng.getrandbits(64)
        values |= {
            value := value ^ random_bitmask(rng.randint(1, 6), range(64))
            for _ in range(6)
        }
    return {value - 2**64 * (value >= 2**63) for value in values}


def test_clusters_match_brute_force(spark, tmp_path, as_if_large):
    rows = corpus.sample_rows("documents") + corpus.edge_case_documents()
    rows += [
        document(5000, "Two WORDS"),
        document(5001, "two\twords"),
        document(5002, "É é"),
    ]
    fingerprints = [fingerprint(row[1]) for row in rows]
    components = find_components(
        set(fingerprints), pairs_within_hamming_distance(set(fingerprints), 4)
    )
    id_fingerprint_pairs = [
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ]
    expected = [
        (
            row[0],
            f"{simhash:016x}",
            min(
                (i for i, v in id_fingerprint_pairs if v in components[simhash]),
                default=None,
            ),
        )
        for row, simhash in zip(rows, fingerprints)
    ]
    data_dir = corpus.write_documents(spark, tmp_path, rows)
    assert_rows(queries.near_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("distance", "claimed_count"), [(4, 800), (3, 10**9), (0, 800)]
)
def test_preserves_connected_components_across_index_pages(
    spark, folder, monkeypatch, distance, claimed_count
):
    monkeypatch.setattr(gray_index, "PAGE_SIZE", 7)
    monkeypatch.setattr(gray_index, "PAGE_FAN_OUT", 3)
    values = clustered_fingerprints()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    edges = gray_index.find_hamming_edges(df, claimed_count, distance, folder).collect()
    assert find_components(values, edges) == find_components(
        values, pairs_within_hamming_distance(values, distance)
    )


def test_index_finds_exactly_the_pairs_within_max_distance():
    values = clustered_fingerprints()
    page = np.array(sorted(values))
    batches = gray_index.GrayIndex(page).matches(page, route=0, max_distance=4)
    actual = [
        pair
        for query_idx, match_idx in batches
        for pair in zip(page[query_idx], page[match_idx])
    ]
    assert sorted(actual) == sorted(pairs_within_hamming_distance(values, 4))


def test_deduplication_keeps_one_row_per_cluster(spark):
    original = generate_text("original", 3000)
    rows = corpus.edge_case_documents() + [document(i, original) for i in range(10, 60)]
    rows += [
        document(70, f"{original} postscript"),
        document(None, original.upper().lower()),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.with_conflicting_columns(make_df(spark, rows))
    )
    expected = {
        row
        for row in corpus.edge_case_documents()
        if split_words(row[1]) or row[0] == 9000
    }
    assert_rows(
        corpus.check_and_drop_conflicting_columns(deduplicated_df),
        [*expected, document(10, original)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_df(spark, [])).collect() == []
