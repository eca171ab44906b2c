"""Find repeated symbol sequences using a distributed suffix array.

Each input row is a *segment*: an array of ``symbols`` starting at offset ``at`` in ``doc``.
A suffix extends to the end of its segment. There are three steps:

1. Rank suffixes by their first 1, 2, 4, ... symbols using prefix doubling (Manber and Myers, 1993).
2. Compute the longest common prefix (LCP) of adjacent suffixes from the ranks at each level.
3. Close LCP intervals bottom-up. An interval's earliest suffix propagates to the parent interval,
   and every other suffix is reported as a repeat whose length is the interval's LCP.

Each iteration is materialized to shared storage and processes only unresolved rows.
"""

from __future__ import annotations

from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowhouse.operators.frames import literal_frame, summarize, union_all
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import materialize, materialize_measured

# Maximum number of ranks that a single task sorts or sweeps at once.
BLOCK_RANKS = 1 << 16

# A sweep leaves at most two open entries per distinct LCP, so one task can merge many blocks.
BLOCK_FAN_IN = 128


def sort_suffixes(segments: DataFrame, scratch: Location) -> tuple[DataFrame, int]:
    """Return the ranked suffixes as ``place, doc, at, length, rank, ranks``, and their count.

    ``place`` is an id that is consecutive within each segment. ``rank`` is the number of smaller
    suffixes, so equal suffixes tie; ``ranks[k]`` is the rank by the first ``2 ** k`` symbols only.
    A segment is excluded from further iterations once all its ranks are final. Each symbol is a
    struct whose first field, ``hash1``, is a uniformly distributed 64-bit integer.
    """
    positions = segments.selectExpr(
        "*", "size(symbols) AS size", "posexplode(symbols)"
    ).selectExpr(
        "monotonically_increasing_id() AS place",
        "doc",
        "at + pos AS at",
        "size - pos AS length",
        "col AS follower",
    )
    positions, n_suffixes = materialize_measured(positions, scratch, "count(*)")
    pending = positions.selectExpr("*", "0L AS rank", "array_repeat(0L, 0) AS ranks")
    bucket_size = isqrt(n_suffixes) + 1
    bucket_expr = f"follower.hash1 DIV {2**62 // bucket_size * 2 - 1}L"

    resolved, step, max_tie_size = [], 1, n_suffixes
    while True:
        ranked = _break_ties(
            pending, bucket_expr if max_tie_size > BLOCK_RANKS else None
        )
        checkpoint, max_tie_size, n_changed = materialize_measured(
            _add_lookahead_rank(ranked, step),
            scratch,
            "max(if(follower IS NULL, 0, n_tied))",
            "count_if(NOT rank <=> try_element_at(ranks, -2))",
        )
        # If an iteration breaks no ties, the ranks have converged.
        if not (max_tie_size and n_changed):
            final_ranks = union_all([*resolved, checkpoint]).select(
                "place", "rank", "ranks"
            )
            return (
                materialize(
                    positions.drop("follower").join(final_ranks, "place"), scratch
                ),
                n_suffixes,
            )
        resolved.append(checkpoint.where("NOT open"))
        pending = checkpoint.where("open")
        step = 2 * step
        bucket_expr = f"follower DIV {bucket_size}"


def find_longest_repeats(
    suffixes: DataFrame, n_suffixes: int, scratch: Location
) -> DataFrame:
    """Return ``doc, at, length, source`` for each position whose symbol also occurs earlier.

    ``length`` is the length of the longest sequence starting there that also starts earlier in
    ``doc, at`` order, and ``source`` is the ``doc`` of one such earlier occurrence. Takes the
    output of ``sort_suffixes``. The result is backed by files in ``scratch``.
    """
    first_occurrence = "min(struct(doc, at, place, length, ranks)) AS head"
    entries = materialize(
        summarize(suffixes, ["rank"], first_occurrence, "count(*) AS n"), scratch
    )
    exact_duplicates = (
        suffixes.join(entries.where("n > 1"), "rank")
        .where("place != head.place")
        .selectExpr("doc", "at", "length", "head.doc AS source")
    )
    lcp_array = _build_lcp_array(entries, suffixes, scratch)
    return exact_duplicates.union(_close_intervals(lcp_array, n_suffixes, scratch))


def _break_ties(suffixes: DataFrame, bucket_expr: str | None) -> DataFrame:
    """Increase each rank by the number of suffixes with the same rank and a smaller ``follower``.

    A frequent prefix can have arbitrarily many followers. To handle this skew, ``bucket_expr``
    buckets the followers and counts are accumulated within and across buckets, which limits each
    window to roughly the square root of the suffix count.
    """
    tied = suffixes.where("follower IS NOT NULL")
    counts = summarize(tied, ["rank", "follower"], "count(*) AS n")
    if bucket_expr:
        counts = counts.selectExpr("*", f"{bucket_expr} AS band")
        bucket_offsets = summarize(
            tied, ["rank", f"{bucket_expr} AS band"], "count(*) AS n"
        ).selectExpr(
            "rank", "band", "sum(n) OVER (PARTITION BY rank ORDER BY band) - n AS below"
        )
        counts = counts.join(bucket_offsets, ["rank", "band"])
        offset_expr = (
            "below + sum(n) OVER (PARTITION BY rank, band ORDER BY follower) - n"
        )
    else:
        offset_expr = "sum(n) OVER (PARTITION BY rank ORDER BY follower) - n"
    rank_offsets = counts.selectExpr(
        "rank", "follower", "n", f"{offset_expr} AS lesser"
    )
    return suffixes.join(rank_offsets, ["rank", "follower"], "left").selectExpr(
        "place", "length", "ranks", "rank + coalesce(lesser, 0) AS rank", "n AS n_tied"
    )


def _add_lookahead_rank(suffixes: DataFrame, step: int) -> DataFrame:
    """Set ``follower`` to the rank ``step`` symbols ahead for each suffix that is still tied."""
    lead_rank = f"lead(rank, {step}, -1L) OVER (PARTITION BY end ORDER BY place)"
    return (
        suffixes.selectExpr("*", "place + length AS end")
        .selectExpr(
            "* EXCEPT (ranks)",
            "concat(ranks, array(rank)) AS ranks",
            f"if(n_tied > 1 AND length >= {step}, {lead_rank}, NULL) AS follower",
        )
        .selectExpr("*", "count(follower) OVER (PARTITION BY end) > 0 AS open")
    )


def _build_lcp_array(
    entries: DataFrame, suffixes: DataFrame, scratch: Location
) -> DataFrame:
    """Return ``rank, doc, at`` for each distinct suffix, and its ``lcp`` with the previous one.

    Suffixes whose ranks match at k levels share at least ``2 ** (k - 1)`` symbols and fewer than
    twice that. Skipping those and comparing again resolves one set bit of the LCP per iteration.
    """
    previous = entries.selectExpr("rank + n AS rank", "head AS other")
    pairs = entries.join(previous, "rank", "left").selectExpr(
        *(
            "rank",
            "head.*",
            "other.place AS other_place",
            "other.ranks AS others",
            "0 AS lcp",
        ),
        "least(head.length, other.length) AS most",
    )
    matching_levels = (
        "size(array_remove(zip_with(ranks, others, (a, b) -> a <=> b), false))"
    )
    next_lcp = "lcp + shiftright(shiftleft(1, levels), 1)"
    resolved = []
    while True:
        compared = pairs.selectExpr(
            "*", f"greatest({matching_levels}, 0) AS levels"
        ).selectExpr(
            *("rank", "doc", "at", "place", "other_place", "most"),
            f"{next_lcp} AS lcp",
            f"levels > 1 AND {next_lcp} < most AS open",
        )
        checkpoint, n_pending = materialize_measured(
            compared, scratch, "count_if(open)"
        )
        resolved.append(checkpoint.where("NOT open"))
        if not n_pending:
            return union_all(resolved).select("rank", "doc", "at", "lcp")
        ranks = suffixes.select("place", "ranks")
        pairs = (
            checkpoint.where("open")
            .selectExpr("*", "place + lcp AS here", "other_place + lcp AS there")
            .join(ranks.toDF("here", "ranks"), "here")
            .join(ranks.toDF("there", "others"), "there")
        )


def _close_intervals(
    entries: DataFrame, n_suffixes: int, scratch: Location
) -> DataFrame:
    """Sweep LCP array blocks in parallel, merging open entries into progressively larger blocks.

    A trailing sentinel with an LCP of 0 closes the remaining intervals.
    """
    sentinel = literal_frame(
        entries.sparkSession, [{"rank": n_suffixes, "lcp": 0}], "rank: bigint, lcp: int"
    )
    entries = union_all([entries, sentinel])
    output_schema = entries.selectExpr("*", "if(lcp > 0, doc, NULL) AS source").schema
    repeats = []
    block_size = min(BLOCK_RANKS, n_suffixes // BLOCK_FAN_IN + 1)
    while True:
        blocks = entries.selectExpr("*", f"rank DIV {block_size} AS block").groupBy(
            "block"
        )
        swept = materialize(blocks.applyInArrow(_sweep_block, output_schema), scratch)
        repeats.append(swept.where("source IS NOT NULL"))
        if block_size > n_suffixes:
            return union_all(repeats).selectExpr("doc", "at", "lcp AS length", "source")
        entries = swept.where("source IS NULL").drop("source")
        block_size = block_size * BLOCK_FAN_IN


def _sweep_block(block: pa.Table) -> pa.Table:
    """Close the LCP intervals contained in a block.

    Two adjacent entries whose LCP is at least that on either side are each other's longest match.
    The later occurrence is emitted with that ``lcp`` and a ``source``, and the earlier one
    represents the merged pair. Entries that remain open are emitted with a null source.
    """
    sort_keys = [(name, "ascending") for name in ("doc", "at")]
    block = block.select(["rank", "doc", "at", "lcp"]).sort_by(sort_keys)
    lcps = block["lcp"].to_pylist()
    stack: list[tuple[int, int, None]] = []
    closed: list[tuple[int, int, int]] = []
    for row in pc.sort_indices(block["rank"]).to_pylist():
        while len(stack) > 1 and stack[-1][1] >= max(stack[-2][1], lcps[row]):
            (right, pair_lcp, _), (left, outer_lcp, _) = stack.pop(), stack.pop()
            stack.append((min(left, right), outer_lcp, None))
            if pair_lcp:
                closed.append((max(left, right), pair_lcp, min(left, right)))
        stack.append((row, lcps[row], None))
    rows, lengths, sources = (
        pa.array(column, pa.int32()) for column in zip(*closed, *stack)
    )
    swept = block.take(rows).set_column(3, "lcp", lengths)
    return swept.append_column("source", block["doc"].take(sources))
