"""Shuffle rows into shards, deriving each row's position from its row number alone.

A keyed permutation of the row numbers replaces sorting by random values. The shuffle is therefore
reproducible, shard sizes differ by at most one row, and a data loader can map rows to slots and
slots to rows without a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.sql import ROW_IN_TASK, typed_literal, identifier
from rowhouse.llm.batches import mix
from rowhouse.storage.location import AnyPath, Location
from rowhouse.storage.workspace import materialize

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in ``[0, size)`` (Black and Rogaway, 2002).

    A Feistel network permutes the integers below the next power of four. Out-of-range results are
    permuted again until in range (cycle walking), which takes under four iterations on average.
    """

    size: int
    seed: int = 0

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys)

    def invert(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys[::-1])

    @property
    def _keys(self) -> np.ndarray:
        seeds = mix(np.full(_FEISTEL_ROUNDS, self.seed % 2**64, np.uint64))
        return mix(seeds + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers below {self.size} can be permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any with the same names.

    Rows are numbered from 0 by the ``order`` columns, nulls first, with ties broken by a hash of
    the whole row. Given ``position = FeistelPermutation(n_rows, seed).apply(row_number)``, the
    shard is ``position % n_shards`` and the slot is ``position // n_shards``, so slots have no gaps.

    The result is independent of input partitioning. Each duplicate row gets its own slot, nulls and
    texts pass through unchanged, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, n_rows = _number_rows(df, order)
    permutation = FeistelPermutation(n_rows, seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    new_columns = {
        "row_number": "number",
        "shard": f"int(position % {n_shards})",
        "slot": f"position DIV {n_shards}",
    }
    return numbered.withColumn(
        "position", F.arrow_udf(permute, "bigint")("number")
    ).selectExpr(
        *(
            f"row.{identifier(name)}"
            for name in df.columns
            if name.lower() not in new_columns
        ),
        *(f"{expr} AS {name}" for name, expr in new_columns.items()),
    )


def write_shards(sharded: DataFrame, target: AnyPath) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, under ``shard=<n>/``.

    A large shard is written by multiple tasks. Reading its files in filename order yields its rows
    in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(
        str(Location.of(sharded.sparkSession, target))
    )


def _number_rows(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``row, number`` and the row count, numbering each range partition in its own task.

    The input partition id is the final tiebreaker, so duplicate rows can also span partitions.
    """
    sort_exprs = [
        *map(identifier, order),
        "xxhash64(to_json(struct(*)))",
        "spark_partition_id()",
    ]
    sort_keys = [f"key{i}" for i in range(len(sort_exprs))]
    partitioned = (
        df.selectExpr(
            "struct(*) AS row",
            *(f"{expr} AS {key}" for key, expr in zip(sort_keys, sort_exprs)),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("row", "spark_partition_id() AS part", f"{ROW_IN_TASK} AS within")
    )
    partitioned = materialize(partitioned)
    partition_sizes = dict(partitioned.groupBy("part").count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    *offsets, n_rows = accumulate(
        (partition_sizes.get(partition_id, 0) for partition_id in partition_ids),
        initial=0,
    )
    row_number = f"{typed_literal(offsets, 'array<bigint>')}[part] + within AS number"
    return partitioned.selectExpr("row", row_number), n_rows
