"""Skew-tolerant window functions: running count, lag and lead.

A plain window over ``post_id`` sorts all rows of a post in a single task, however many there are.
This module samples boundaries that split each hot key into slices of consecutive rows. The window
runs per slice, and one summary row per slice propagates counts and values across the boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from rowhouse.functions.sql import typed_literal, is_one_of
from rowhouse.operators.frames import summarize

MIN_SLICE_ROWS = 10_000
MAX_SLICES = 4_096
_SAMPLES_PER_SLICE = 16


def with_neighbours(
    df: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate rows, and add ``position``, ``previous`` and ``next`` within each ``key``.

    ``order`` lists numeric, non-null columns that uniquely identify a row within its key.
    ``position`` is the running count of non-null ``value_col`` values, including the current row;
    ``previous`` and ``next`` are the nearest non-null values before and after it. Rows with a null
    value look up their neighbours without affecting them, so this also serves as an as-of join.
    """
    boundaries = _sample_slice_boundaries(df.select(key, *order))
    if not boundaries:
        return _with_window_columns(df.distinct(), key, order, value_col)

    sliced_df = df.distinct().selectExpr(
        "*", f"{_slice_index_expr(df, key, order, boundaries)} AS _slice"
    )
    sort_key = f"if({value_col} IS NULL, NULL, struct({', '.join(order)}))"
    slice_stats = summarize(
        sliced_df.where(_is_sliced_key_expr(key, boundaries)),
        [key, "_slice"],
        f"count({value_col}) AS n",
        f"min_by({value_col}, {sort_key}) AS head",
        f"max_by({value_col}, {sort_key}) AS tail",
    )
    cross_slice_window = f"OVER (PARTITION BY {key} ORDER BY _slice)"
    carryover_df = slice_stats.selectExpr(
        key,
        "_slice",
        f"sum(n) {cross_slice_window} - n AS _earlier",
        f"lag(tail) IGNORE NULLS {cross_slice_window} AS _before",
        f"lead(head) IGNORE NULLS {cross_slice_window} AS _after",
    )
    windowed_df = _with_window_columns(sliced_df, f"{key}, _slice", order, value_col)
    return windowed_df.join(carryover_df, [key, "_slice"], "left").selectExpr(
        *df.columns,
        "position + coalesce(_earlier, 0) AS position",
        "coalesce(previous, _before) AS previous",
        "coalesce(next, _after) AS next",
    )


def _with_window_columns(
    df: DataFrame, partition_by: str, order: Sequence[str], value_col: str
) -> DataFrame:
    window = f"PARTITION BY {partition_by} ORDER BY {', '.join(order)}"
    return df.selectExpr(
        "*",
        f"count({value_col}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS position",
        f"lag({value_col}) IGNORE NULLS OVER ({window}) AS previous",
        f"lead({value_col}) IGNORE NULLS OVER ({window}) AS next",
    )


def _sample_slice_boundaries(df: DataFrame) -> list[dict]:
    """Return the sorted slice start boundaries, chosen from a sample.

    Slice size grows with the data, capping the sample near 65,000 rows and boundaries near 4,000.
    """
    n_rows = df.count()
    rows_per_slice = max(MIN_SLICE_ROWS, n_rows // MAX_SLICES)
    if n_rows <= rows_per_slice:
        return []
    sample = set(
        df.sample(min(1.0, _SAMPLES_PER_SLICE / rows_per_slice), seed=0).collect()
    )
    return [
        row.asDict()
        for _, key_rows in groupby(sorted(sample), key=lambda row: row[0])
        for row in list(key_rows)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]


def _is_sliced_key_expr(key: str, boundaries: list[dict]) -> str:
    return is_one_of(key, sorted({boundary[key] for boundary in boundaries}))


def _slice_index_expr(
    df: DataFrame, key: str, order: Sequence[str], boundaries: list[dict]
) -> str:
    """Build a binary search expression that counts the boundaries at or before a row."""
    boundary_array = typed_literal(
        boundaries, f"array<{df.select(key, *order).schema.simpleString()}>"
    )
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    can_advance = f"get({boundary_array}, passed + step - 1) <= struct({', '.join([key, *order])})"
    search_expr = f"aggregate(array({steps}), 0, (passed, step) -> passed + if({can_advance}, step, 0))"
    return f"if({_is_sliced_key_expr(key, boundaries)}, {search_expr}, 0)"
