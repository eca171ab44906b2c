"""Connect 64-bit fingerprints within a Hamming distance, using a hierarchical Gray-order index.

Adjacent fingerprints in Gray order share most of their bits. Each index node stores the bits common
to all of its descendants as a mask and a pattern, so a search can prune a subtree once the
accumulated distance exceeds the limit (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", 2015).

Fingerprints are sorted once per *route*, a mask selecting the bits used as the sort prefix. Every
matching pair has the same prefix for at least one route, so only fingerprints with the same *root*
(prefix value) need to be compared. The sorted rows are split into pages of bounded size. Index
levels within a page are held in task memory. Higher levels are DataFrames, so there is no limit on
the number of fingerprints per root.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowhouse.operators.frames import summarize
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import materialize, materialize_measured

PAGE_SIZE = 5_000
PAGE_FAN_OUT = 64

_FAN_OUT = 4
_MAX_FRONTIER_SIZE = 1 << 16

# Target fingerprints per root, assuming a uniform distribution. Prefixes are lengthened to reach
# it, which also increases the number of routes.
_TARGET_ROOT_SIZE = 256
_MAX_ROUTE_BLOCKS = 4


def find_hamming_edges(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int, scratch: Location
) -> DataFrame:
    """Return ``source, target`` edges among ``n_fingerprints`` distinct ``fingerprint`` values.

    The edges have the same connected components as the graph of all pairs within ``max_distance``
    bits. Each task reduces its matches to a spanning forest to avoid materializing every pair.
    """
    entries = ", ".join(
        _index_entry_expr(*route)
        for route in _iter_routes(n_fingerprints, max_distance)
    )
    sorted_entries = (
        fingerprints.selectExpr("fingerprint", f"inline(array({entries}))")
        .repartitionByRange("route", "gray_rank")
        .sortWithinPartitions("route", "gray_rank")
    )
    page_schema = "route bigint, gray_rank bigint, members array<bigint>"
    pages = materialize(
        sorted_entries.mapInArrow(_split_into_pages, page_schema), scratch
    )
    candidates = pages.selectExpr(
        "route", "members", "slice(members, 1, 0) AS visitors"
    )
    candidates = candidates.unionByName(
        _find_cross_page_candidates(pages, max_distance, scratch)
    )

    def search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for route, *sides in zip(
                batch["route"], batch["members"], batch["visitors"]
            ):
                members, probes = (side.values.to_numpy() for side in sides)
                yield _build_spanning_forest(
                    members, probes, route.as_py(), max_distance
                )

    return candidates.mapInArrow(search_pages, "source bigint, target bigint")


class GrayIndex:
    """In-memory index for one page. Nodes store only common bits not covered by their parent."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        ones, zeros = fingerprints, ~fingerprints
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ones) > 1:
            starts = np.arange(0, len(ones), _FAN_OUT)
            parent_bits = [
                np.bitwise_and.reduceat(bits, starts) for bits in (ones, zeros)
            ]
            inherited = np.repeat(parent_bits[0] | parent_bits[1], _FAN_OUT)[
                : len(ones)
            ]
            self.levels.insert(0, ((ones | zeros) & ~inherited, ones))
            ones, zeros = parent_bits
        self.levels.insert(0, (ones | zeros, ones))

    def matches(
        self, queries: np.ndarray, route: int, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of matching queries and members, in batches of bounded size.

        A pair matches if it agrees on the ``route`` bits and is within ``max_distance``.
        """
        query_ids = np.arange(len(queries))
        stack = [
            (0, query_ids, np.zeros_like(query_ids), np.zeros(len(queries), np.uint8))
        ]
        while stack:
            depth, query_idx, node_idx, distance = stack.pop()
            masks, patterns = self.levels[depth]
            diff_bits = (queries[query_idx] ^ patterns[node_idx]) & masks[node_idx]
            distance = distance + np.bitwise_count(diff_bits.view(np.uint64))
            candidates = np.flatnonzero(
                (distance <= max_distance) & (diff_bits & route == 0)
            )
            if depth + 1 == len(self.levels):
                yield query_idx[candidates], node_idx[candidates]
                continue
            for start in range(0, len(candidates), _MAX_FRONTIER_SIZE):
                batch = candidates[start : start + _MAX_FRONTIER_SIZE]
                children = (
                    node_idx[batch, None] * _FAN_OUT + np.arange(_FAN_OUT)
                ).ravel()
                exists = children < len(self.levels[depth + 1][0])
                batch = np.repeat(batch, _FAN_OUT)[exists]
                stack.append(
                    (depth + 1, query_idx[batch], children[exists], distance[batch])
                )


def _iter_routes(
    n_fingerprints: int, max_distance: int
) -> Iterator[tuple[list[range], list[range]]]:
    """Yield each choice of prefix bit blocks, with the ``max_distance`` blocks that may differ."""
    for n_prefix_blocks in range(1, min(_MAX_ROUTE_BLOCKS, 64 - max_distance) + 1):
        n_blocks = n_prefix_blocks + max_distance
        if n_fingerprints <= _TARGET_ROOT_SIZE * 2 ** (64 * n_prefix_blocks / n_blocks):
            break
    bounds = (64 * i // n_blocks for i in range(n_blocks + 1))
    blocks = [range(*endpoints) for endpoints in pairwise(bounds)]
    for prefix_blocks in combinations(blocks, n_prefix_blocks):
        yield list(prefix_blocks), [
            block for block in blocks if block not in prefix_blocks
        ]


def _index_entry_expr(prefix_blocks: list[range], others: list[range]) -> str:
    """Build SQL for a route's mask and the fingerprint's Gray rank with the prefix bits first."""
    shifted_blocks, offset = [], 64
    for block in prefix_blocks + others:
        offset -= len(block)
        bits = f"shiftrightunsigned(fingerprint & {_bitmask(block)}L, {block.start})"
        shifted_blocks.append(f"shiftleft({bits}, {offset})")
    decode = "(code, step) -> code ^ shiftrightunsigned(code, step)"
    rank = (
        f"aggregate(array(1, 2, 4, 8, 16, 32), {' | '.join(shifted_blocks)}, {decode})"
    )
    route = _bitmask(bit for block in prefix_blocks for bit in block)
    return f"struct({route}L AS route, {rank} ^ {_bitmask([63])}L AS gray_rank)"


def _bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        route_boundaries = np.flatnonzero(np.diff(batch["route"].to_numpy())) + 1
        starts = np.union1d(np.arange(0, len(batch), PAGE_SIZE), route_boundaries)
        members = pa.ListArray.from_arrays([*starts, len(batch)], batch["fingerprint"])
        yield batch.select(["route", "gray_rank"]).take(starts).append_column(
            "members", members
        )


def _find_cross_page_candidates(
    pages: DataFrame, max_distance: int, scratch: Location
) -> DataFrame:
    """Return candidate segment pairs as ``route, members, visitors`` for roots that span pages."""
    boundary_roots = (
        "array_distinct(array(members[0] & route, element_at(members, -1) & route))"
    )
    segments = pages.selectExpr("*", f"explode({boundary_roots}) AS root").selectExpr(
        "struct(route, root) AS tree",
        "gray_rank",
        "filter(members, f -> f & route = root) members",
    )
    leaves = segments.selectExpr(
        "tree",
        "gray_rank",
        "aggregate(members, -1L, (shared, f) -> shared & f) AS ones",
        "aggregate(members, -1L, (shared, f) -> shared & ~f) AS zeros",
    ).selectExpr(
        "*", "row_number() OVER (PARTITION BY tree ORDER BY gray_rank) - 1L AS number"
    )
    leaves, max_leaf_idx = materialize_measured(
        leaves, scratch, "coalesce(max(number), 0)"
    )

    spans = [1]
    while spans[0] * PAGE_FAN_OUT <= max_leaf_idx:
        spans.insert(0, spans[0] * PAGE_FAN_OUT)
    pairs = leaves.where("number = 1").selectExpr(
        "tree", "0L AS left_node", "0L AS right_node"
    )
    for span in spans:
        pairs = _expand_child_pairs(pairs, leaves, span, max_distance)

    leaf_members = segments.join(leaves, ["tree", "gray_rank"]).select(
        "tree", "number", "members"
    )
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        pairs.where("left_node < right_node")
        .join(leaf_members.toDF("tree", "left_node", "members"), ["tree", "left_node"])
        .join(
            leaf_members.toDF("tree", "right_node", "visitors"), ["tree", "right_node"]
        )
        .repartition(n_partitions, "tree", "left_node", "right_node")
        .select("tree.route", "members", "visitors")
    )


def _expand_child_pairs(
    pairs: DataFrame, leaves: DataFrame, span: int, max_distance: int
) -> DataFrame:
    """Expand node pairs into child pairs (``span`` leaves per child), pruning by distance."""
    common_bits = "struct(bit_and(ones) AS ones, bit_and(zeros) AS zeros) AS shared"
    nodes = summarize(leaves, ["tree", f"number DIV {span} AS node"], common_bits)
    nodes = nodes.selectExpr("tree", f"node DIV {PAGE_FAN_OUT}", "node", "shared")
    min_distance = "bit_count((a.ones & b.zeros) | (a.zeros & b.ones))"
    return (
        pairs.join(
            nodes.toDF("tree", "left_node", "left_child", "a"), ["tree", "left_node"]
        )
        .join(
            nodes.toDF("tree", "right_node", "right_child", "b"), ["tree", "right_node"]
        )
        .where(f"left_child <= right_child AND {min_distance} <= {max_distance}")
        .selectExpr("tree", "left_child AS left_node", "right_child AS right_node")
    )


def _build_spanning_forest(
    members: np.ndarray, probes: np.ndarray, route: int, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matches between ``probes`` and ``members``.

    If ``probes`` is empty, the members are matched against each other.
    """
    queries, offset = (probes, len(members)) if len(probes) else (members, 0)
    vertices = np.concatenate([members, probes])
    parents = np.arange(len(vertices))
    for query_idx, member_idx in GrayIndex(members).matches(
        queries, route, max_distance
    ):
        parents = _union_components(parents, query_idx + offset, member_idx)
    children = np.flatnonzero(parents != np.arange(len(vertices)))
    return pa.record_batch(
        {"source": vertices[children], "target": vertices[parents[children]]}
    )


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each pair. ``parents`` is fully path-compressed on entry and exit."""
    while (disjoint := parents[left] != parents[right]).any():
        left = parents[left[disjoint]]
        right = parents[right[disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return parents
