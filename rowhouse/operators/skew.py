"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.sql import identifier, is_one_of
from rowhouse.operators.frames import estimated_bytes

SALT = "_salt"

# Minimum row count of a hot key. Any key outside the top 1,000 holds under 0.1% of all rows.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 32
_SAMPLES_PER_SALT_BUCKET = 4

# Salt buckets are hashed to partitions, so an even distribution needs several per partition.
MAX_SALT_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class Salting:
    """Spreads each hot key's fact rows over salt buckets and replicates its dimension row to each.

    ``lanes`` maps each hot key to its number of salt buckets, which is capped at ``max_lanes``.
    """

    key: str
    lanes: Mapping[int | str, int]
    max_lanes: int

    @classmethod
    def measure(cls, fact_df: DataFrame, key: str) -> Salting:
        """Detect hot keys from a sample. Missing one affects performance but not correctness."""
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
        key_counts = (
            fact_df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
        )
        hot_keys = key_counts.where(f"count >= {fraction * HOT_KEY_ROWS}").orderBy(
            F.desc("count")
        )
        n_partitions = int(
            fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        max_buckets = MAX_SALT_BUCKETS_PER_PARTITION * n_partitions
        bucket_counts = {
            value: min(
                max_buckets, 2 ** (count // _SAMPLES_PER_SALT_BUCKET).bit_length()
            )
            for value, count in hot_keys.limit(MAX_HOT_KEYS).collect()
        }
        return cls(key, bucket_counts, max_buckets)

    def scatter(self, fact_df: DataFrame) -> DataFrame:
        """Add a salt column by hashing the partition ID and the row's bigint columns.

        This spreads out duplicate rows and is deterministic on retry. String columns are not
        hashed, so they can still be pruned. Null keys are salted too.
        """
        bigint_cols = (
            identifier(name) for name, dtype in fact_df.dtypes if dtype == "bigint"
        )
        hash_expr = f"hash({', '.join(['spark_partition_id()', *bigint_cols])})"
        n_buckets = f"if({self.key} IS NULL, {self.max_lanes}, {self._lanes_of_row})"
        return fact_df.selectExpr("*", f"pmod({hash_expr}, {n_buckets}) AS {SALT}")

    def replicate(self, dim_df: DataFrame) -> DataFrame:
        return dim_df.selectExpr(
            "*", f"explode(sequence(0, {self._lanes_of_row} - 1)) {SALT}"
        )

    @property
    def _lanes_of_row(self) -> str:
        return salt_bucket_count_expr(self.key, self.lanes)


def salt_bucket_count_expr(
    key: str, bucket_counts: Mapping[int | str, int], default: int = 1
) -> str:
    """Build an expression for the number of salt buckets of a row's ``key``.

    There are few distinct bucket counts, so one set lookup per count is enough.
    """
    keys_by_count = defaultdict(list)
    for value, count in bucket_counts.items():
        keys_by_count[count].append(value)
    cases = " ".join(
        f"WHEN {is_one_of(key, keys_by_count[count])} THEN {count}"
        for count in keys_by_count
    )
    return f"CASE {cases} ELSE {default} END" if cases else str(default)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension that has one row per key.

    A dimension within the broadcast threshold is broadcast, which avoids shuffling the fact table.
    Otherwise, hot keys are salted. Adaptive query execution alone is not enough: it splits a skewed
    join only if no aggregation on the same key comes directly before or after it.

    Pass ``key_sample`` to detect hot keys from a DataFrame cheaper to compute than ``fact_df``.
    """
    if fits_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), key, how)
    salting = Salting.measure(fact_df if key_sample is None else key_sample, key)
    return (
        salting.scatter(fact_df)
        .join(salting.replicate(dim_df), [key, SALT], how)
        .drop(SALT)
    )
