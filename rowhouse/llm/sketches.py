"""Mergeable quantile sketches, stored as ``bucket, n`` rows under arbitrary grouping keys.

Buckets grow geometrically, as in DDSketch (Masson et al., 2019), so each quantile is accurate to
within ``RELATIVE_ERROR`` and a sketch has at most a few thousand rows. Merging sums the counts,
which is lossless and makes the result independent of input partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rowhouse.operators.frames import summarize

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Sentinel bucket for zero. The index is low enough that its value underflows to zero.
_ZERO_BUCKET = -1_000_000


def build_sketches(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Build one sketch per key for a non-negative ``value``, ignoring nulls."""
    bucket = f"if({value} > 0, ceil(log({_BUCKET_GROWTH_FACTOR}D, {value})), {_ZERO_BUCKET}) AS bucket"
    return summarize(df.where(f"{value} IS NOT NULL"), [*keys, bucket], "count(*) AS n")


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, either to roll up finer groups or to combine batches."""
    return summarize(sketches, [*keys, "bucket"], "sum(n) AS n")


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` and an estimate of each of the named ``quantiles``, per key."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cdf = sketches.selectExpr(
        "*",
        f"sum(n) OVER ({partition_clause} ORDER BY bucket) / sum(n) OVER ({partition_clause}) AS reached",
        f"pow({_BUCKET_GROWTH_FACTOR}D, bucket) * {1 - RELATIVE_ERROR}D AS value",
    )
    quantile_exprs = (
        f"min(if(reached >= {quantile}, value, NULL)) {name}"
        for name, quantile in quantiles.items()
    )
    return summarize(cdf, keys, "sum(n) AS n", *quantile_exprs)
