"""General-purpose helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from rowhouse.functions.sql import typed_literal, exprs, quote


def literal_frame(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """Build a small metadata DataFrame from SQL literals, so it needs no Python worker."""
    array_literal = typed_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).selectExpr(f"inline({array_literal})")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as the first column."""
    return union_all(
        df.selectExpr(f"{quote(key)} AS {label_col}", "*") for key, df in dfs.items()
    )


def summarize(rows: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and aggregate with ``agg_exprs``, all given as SQL expressions."""
    return rows.groupBy(*exprs(*keys)).agg(*exprs(*agg_exprs))


def summarize_with_empty_groups(
    rows: DataFrame, key: str, groups: Iterable[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate like ``summarize``, returning a row for each of ``groups`` even if it is empty.

    Each group is padded with a row of nulls, so ``agg_exprs`` must count columns rather than ``*``.
    """
    placeholders = literal_frame(
        rows.sparkSession, ({key: group} for group in groups), f"{key}: string"
    )
    return summarize(union_all([rows, placeholders]), [key], *agg_exprs)


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter once per reference. Wrapping
    it in a generator prevents this, as filters on generator output are not pushed down.
    """
    computed_df = rows.withColumn("_value", value)
    return computed_df.selectExpr(
        "* EXCEPT (_value)", f"explode_outer(array(_value)) AS {name}"
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and runs no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_min_partitions(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition a scan only if it has too few splits to keep the cluster busy."""
    min_partitions = partitions or rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= min_partitions
        else rows.repartition(min_partitions)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk for reuse across jobs, and unpersist on exit.

    Lineage is preserved, so the partitions of a lost executor are recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()
