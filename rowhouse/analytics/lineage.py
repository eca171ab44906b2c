"""Track code block lineage across the versions of a post.

Blocks are matched between consecutive versions in two steps. Identical blocks are matched first.
The rest are split into *shingles*: unigrams and bigrams of word and symbol tokens. The n-th
occurrence of a shingle in the old version matches its n-th occurrence in the new one. Counting
these matches finds overlapping blocks in linear time, without an all-pairs comparison.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.analytics.revisions import build_version_chain
from rowhouse.functions import markdown
from rowhouse.functions.sql import exprs, let, quote
from rowhouse.operators.frames import summarize, union_all
from rowhouse.operators.graphs import find_roots
from rowhouse.storage.workspace import materialize

# Two blocks match if they share at least this fraction of the smaller block's shingles.
MIN_OVERLAP = 0.5

_VERSION_COLUMNS = ("post_id", "version", "history_id", "previous_id")
_BLOCK_PAIR_COLUMNS = ("new_at", "new_size", "old_at", "old_size", "n_shared")
_TOKEN_PATTERN = quote(r"(?U)\w+|[^\w \t]")


def build_code_block_lineage(
    history: DataFrame, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Return one row per code block transition between consecutive versions.

    ``block_no`` is the block in version ``history_id`` and ``previous_block_no`` the block in
    version ``previous_id``, both numbered as in ``revision_blocks``. ``change`` is one of

    * ``added`` or ``removed``, with a null block number on the missing side;
    * ``unchanged``, or ``moved`` if outside the longest subsequence of blocks still in order;
    * ``restored`` for a previously removed block that reappears, for example after a rollback;
    * ``edited``, ``split`` (one row per resulting block) or ``merged`` (one row per source).

    ``similarity`` is the Dice coefficient of the two blocks' shingles. ``origin_history_id`` and
    ``origin_block_no`` identify the lineage by its root, the originally added block that this one
    descends from. A merged block inherits the lineage of its largest source, and a restored block
    inherits that of the first identical block removed from the same post.
    """
    blocks = _match_identical_blocks(history)
    changes = materialize(
        union_all(
            [
                _classify_identical_blocks(blocks),
                _classify_changed_blocks(blocks, min_overlap),
            ]
        )
    )

    block_key = "concat(history_id, ':', block_no)"
    previous_block_key = "concat(previous_id, ':', previous_block_no)"
    first_removals = summarize(
        changes.where("change = 'removed'"),
        ["post_id", "old_hash AS new_hash"],
        f"min(struct(version, {previous_block_key} AS block)) AS loss",
    )
    is_restored = "change = 'added' AND loss.version < version"
    changes = changes.join(
        materialize(first_removals), ["post_id", "new_hash"], "left"
    ).selectExpr(
        "* EXCEPT (change)",
        f"if({is_restored}, 'restored', change) AS change",
        f"CASE WHEN is_heir THEN {previous_block_key} WHEN {is_restored} THEN loss.block END AS target",
    )
    parent_edges = changes.where("target IS NOT NULL").selectExpr(
        f"{block_key} AS node", "target"
    )
    roots = find_roots(parent_edges).select("node", "root")
    keyed_changes = changes.selectExpr(
        "*", f"coalesce({block_key}, {previous_block_key}) AS node"
    )
    return keyed_changes.join(roots, "node", "left").selectExpr(
        "post_id",
        "version",
        "history_id",
        "block_no",
        "previous_id",
        "previous_block_no",
        "change",
        "similarity",
        "bigint(split_part(coalesce(root, node), ':', 1)) AS origin_history_id",
        "bigint(split_part(coalesce(root, node), ':', 2)) AS origin_block_no",
    )


def _match_identical_blocks(history: DataFrame) -> DataFrame:
    """Return the code blocks of each version and its predecessor, with exact matches marked.

    ``twin_no`` is the number of the identical block in the other version, if any. The matching
    steps that follow work within one ``history_id``, so the code is not shuffled again and a group
    never exceeds two post bodies.
    """
    numbered_blocks_expr = f"transform({markdown.extract_blocks('text')}, (block, i) -> (i + 1L AS no, block AS block))"
    code_blocks_expr = (
        f"filter({numbered_blocks_expr}, item -> item.block.kind = 'code')"
    )
    stacked_versions = build_version_chain(
        history, f"{code_blocks_expr} AS blocks"
    ).selectExpr(
        "post_id",
        "position AS version",
        "this.id AS history_id",
        "previous.id AS previous_id",
        "stack(2, false, previous.blocks, true, this.blocks) AS (is_new, blocks)",
    )
    blocks = stacked_versions.selectExpr(
        *_VERSION_COLUMNS, "is_new", "inline(blocks)"
    ).repartition("history_id")
    occurrence_no = (
        "row_number() OVER (PARTITION BY history_id, block.content, is_new ORDER BY no)"
    )
    matching_block_no = (
        "nullif(sum(no) OVER (PARTITION BY history_id, block.content, copy_no) - no, 0)"
    )
    return blocks.selectExpr("*", f"{occurrence_no} AS copy_no").selectExpr(
        *_VERSION_COLUMNS,
        "is_new",
        "no",
        "block.content",
        f"{matching_block_no} AS twin_no",
    )


def _classify_identical_blocks(blocks: DataFrame) -> DataFrame:
    exact_matches = blocks.where("is_new AND twin_no IS NOT NULL")
    matches_by_version = summarize(
        exact_matches,
        _VERSION_COLUMNS,
        "sort_array(collect_list(struct(no, twin_no))) AS twins",
    )
    flagged_matches = matches_by_version.withColumn(
        "stays", _in_longest_increasing_subsequence(F.col("twins.twin_no"))
    )
    return flagged_matches.selectExpr(
        *_VERSION_COLUMNS, "inline(arrays_zip(twins, stays))"
    ).selectExpr(
        *_VERSION_COLUMNS,
        "twins.no AS block_no",
        "twins.twin_no AS previous_block_no",
        "if(stays, 'unchanged', 'moved') AS change",
        "1D AS similarity",
        "true AS is_heir",
    )


def _in_longest_increasing_subsequence(numbers: Column) -> Column:
    """Return a boolean mask that selects one longest increasing subsequence of an array."""

    def compute_mask(values: list[int]) -> list[bool]:
        tails, lengths = [], []
        for value in values:
            lengths.append(bisect_left(tails, value) + 1)
            tails[lengths[-1] - 1 : lengths[-1]] = [value]
        mask, target_length = [], len(tails)
        for length in reversed(lengths):
            mask.append(length == target_length)
            target_length -= mask[-1]
        return mask[::-1]

    def compute_mask_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [compute_mask(values) for values in batch.to_pylist()], pa.list_(pa.bool_())
        )

    return F.arrow_udf(compute_mask_batch, "array<boolean>")(numbers)


def _classify_changed_blocks(blocks: DataFrame, min_overlap: float) -> DataFrame:
    """Classify blocks without an exact match as added, removed, edited, split or merged."""
    overlaps = _count_shared_shingles(blocks.where("twin_no IS NULL")).selectExpr(
        "*",
        f"""block_no IS NOT NULL AND previous_block_no IS NOT NULL
            AND n_shared >= {min_overlap} * least(new_size, old_size) AS is_link""",
    )

    def build_window_exprs(block_col: str, other_block_col: str) -> list[str]:
        window = f"PARTITION BY history_id, {block_col}"
        ranking_window = (
            f"{window} ORDER BY is_link DESC, n_shared DESC, {other_block_col}"
        )
        return [
            f"count_if(is_link) OVER ({window})",
            f"row_number() OVER ({ranking_window}) = 1",
        ]

    n_sources, is_best_for_new = build_window_exprs("block_no", "previous_block_no")
    n_targets, is_best_for_old = build_window_exprs("previous_block_no", "block_no")
    ranked_overlaps = overlaps.selectExpr(
        "*",
        f"{n_sources} AS n_sources",
        f"{is_best_for_new} AS leads_new",
        f"{n_targets} AS n_pieces",
        f"{is_best_for_old} AS leads_old",
    )
    # A block with no match is emitted once, as added or removed, from its top-ranked overlap row.
    changes_expr = """stack(3,
        is_link, block_no, previous_block_no,
        CASE WHEN n_pieces > 1 THEN 'split' WHEN n_sources > 1 THEN 'merged' ELSE 'edited' END,
        2 * n_shared / (new_size + old_size), leads_new,

        block_no IS NOT NULL AND n_sources = 0 AND leads_new, block_no, NULL, 'added', NULL, false,

        previous_block_no IS NOT NULL AND n_pieces = 0 AND leads_old,
        NULL, previous_block_no, 'removed', NULL, false
    ) AS (applies, block_no, previous_block_no, change, similarity, is_heir)"""
    candidate_changes = ranked_overlaps.selectExpr(
        *_VERSION_COLUMNS, "old_hash", "new_hash", changes_expr
    )
    return candidate_changes.where("applies").drop("applies")


def _count_shared_shingles(blocks: DataFrame) -> DataFrame:
    """Count matching shingles per block pair. Unmatched shingles are paired with a null block.

    Exploded into rows, shingles would be hundreds of times the size of the code. They are therefore
    computed on the fly for each version and never pass through a sort or aggregation.
    """
    side_filters = {"new": "is_new", "old": "NOT is_new"}
    collect_template = (
        "sort_array(collect_list(struct(no, content)) FILTER (WHERE {})) AS {}"
    )
    versions = summarize(
        blocks,
        _VERSION_COLUMNS,
        *(collect_template.format(side_filters[side], side) for side in side_filters),
    )

    # Most versions have unmatched blocks on one side only; use one placeholder shingle per block.
    shingles_expr = f"if(size(new) > 0 AND size(old) > 0, {_hash_shingles('block.content')}, array(0L))"
    block_id_expr = "struct(block.no, xxhash64(block.content) AS hash)"
    shingle_matches = versions.select(
        *_VERSION_COLUMNS,
        *exprs(
            *(
                f"transform({side}, block -> {block_id_expr}) AS {side}"
                for side in side_filters
            )
        ),
        _match_shingles(
            *exprs(
                *(
                    f"transform({side}, block -> {shingles_expr})"
                    for side in side_filters
                )
            )
        ),
    )
    overlaps = shingle_matches.selectExpr("*", "inline(pairs)").selectExpr(
        *_VERSION_COLUMNS,
        "get(new, int(new_at)).no AS block_no",
        "new_size",
        "get(new, int(new_at)).hash AS new_hash",
        "get(old, int(old_at)).no AS previous_block_no",
        "old_size",
        "get(old, int(old_at)).hash AS old_hash",
        "n_shared",
    )
    return overlaps.repartition("history_id")


def _match_shingles(new_shingles: Column, old_shingles: Column) -> Column:
    """Return a ``pairs`` column with each block pair's indices, sizes and shared shingle count.

    Each input is a nested array with one array of shingles per block.
    """

    def count_matches(
        new_blocks: list[list[int]], old_blocks: list[list[int]]
    ) -> list[tuple]:
        inverted_index = defaultdict(list)
        pair_counts = Counter()
        for old_idx in reversed(range(len(old_blocks))):
            for shingle in old_blocks[old_idx]:
                inverted_index[shingle].append(old_idx)
        for new_idx, shingles in enumerate(new_blocks):
            pair_counts.update(
                (new_idx, candidates.pop() if candidates else None)
                for candidates in map(inverted_index.get, shingles)
            )
        pair_counts.update(
            (None, old_idx)
            for unmatched in inverted_index.values()
            for old_idx in unmatched
        )
        new_sizes, old_sizes = (
            dict(enumerate(map(len, blocks))) for blocks in (new_blocks, old_blocks)
        )
        return [
            (i, new_sizes.get(i), j, old_sizes.get(j), n)
            for (i, j), n in pair_counts.items()
        ]

    def iter_versions(batch: pa.Array) -> Iterator[list[list[int]]]:
        return (
            [block.values.to_numpy().tolist() for block in version.values]
            for version in batch
        )

    def count_matches_batch(new_batch: pa.Array, old_batch: pa.Array) -> pa.Array:
        pair_type = pa.struct([(name, pa.int64()) for name in _BLOCK_PAIR_COLUMNS])
        return pa.array(
            list(
                map(count_matches, iter_versions(new_batch), iter_versions(old_batch))
            ),
            pa.list_(pair_type),
        )

    return_type = (
        f"array<struct<{', '.join(f'{name}: bigint' for name in _BLOCK_PAIR_COLUMNS)}>>"
    )
    return F.arrow_udf(count_matches_batch, return_type)(
        new_shingles, old_shingles
    ).alias("pairs")


def _hash_shingles(code_expr: str) -> str:
    """Build SQL that hashes each line's unigrams and bigrams, padding bigrams at both line ends."""
    left_tokens = "concat(array(''), tokens)"
    right_tokens = "concat(tokens, array(''))"
    bigram_hashes = (
        f"zip_with({left_tokens}, {right_tokens}, (a, b) -> xxhash64(a, ' ', b))"
    )
    shingle_hashes = (
        f"concat(transform(tokens, token -> xxhash64(token)), {bigram_hashes})"
    )
    line_shingles = let(
        "tokens", f"regexp_extract_all(line, {_TOKEN_PATTERN}, 0)", shingle_hashes
    )
    return f"flatten(transform({markdown.extract_non_empty_lines(code_expr)}, line -> {line_shingles}))"
