"""Compute dataset metrics from the stored outputs rather than from job-reported counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from rowhouse.functions.sql import count_non_null, identifier, quote, total
from rowhouse.lookups import lookup_schema
from rowhouse.operators.frames import (
    literal_frame,
    summarize,
    summarize_with_empty_groups,
    union_all,
)
from rowhouse.plans.load import LoadResult
from rowhouse.schemas import TableSchema, snake_case
from rowhouse.sinks.dataset import Dataset

RESULTS_SCHEMA = "table_name: string, status: string, n_clean: bigint, n_rejected: bigint, n_errors: bigint"

# Metric name -> (output to read, aggregate expression).
_MEASURES = {
    "n_loaded": ("tables", "count(in_table)"),
    "n_ids": ("tables", "count(DISTINCT id)"),
    "n_values": ("tables", total("n_values")),
    "max_id": ("tables", "max(id)"),
    "n_exported": ("exports", "count(in_export)"),
    "n_quarantined": ("quarantines", "count(in_quarantine)"),
}


def results_frame(dataset: Dataset, results: Sequence[LoadResult]) -> DataFrame:
    return literal_frame(dataset.spark, map(asdict, results), RESULTS_SCHEMA)


def summarize_dataset(
    dataset: Dataset, schemas: Sequence[TableSchema], *metrics: str
) -> DataFrame:
    """Return one row per table with the requested metrics, reading only the outputs they need.

    ``n_loaded``, ``n_ids``, ``n_values`` (non-null cells) and ``max_id`` describe the table,
    ``n_exported`` its export and ``n_quarantined`` its quarantine.
    """
    readers = {
        "tables": _table_rows,
        "exports": _export_rows,
        "quarantines": _quarantine_rows,
    }
    outputs = dict.fromkeys(_MEASURES[metric][0] for metric in metrics)
    return summarize_with_empty_groups(
        union_all(readers[output](dataset, schemas) for output in outputs),
        "table_name",
        (schema.name for schema in schemas),
        *(f"{_MEASURES[metric][1]} AS {metric}" for metric in metrics),
    )


def lookup_usage(dataset: Dataset, lookup: str, fact_df: DataFrame) -> DataFrame:
    """Count the rows in ``fact_df`` that reference each ``Id, Type`` of a stored lookup."""
    lookup_df = dataset.table(lookup_schema(lookup)).read()
    counts_df = summarize(fact_df, [f"{snake_case(lookup)}_id AS Id"], "count(*) AS n")
    return lookup_df.join(counts_df, "Id", "left").selectExpr(
        "Id", "Type", "coalesce(n, 0) AS n_uses"
    )


def _table_rows(dataset: Dataset, schemas: Sequence[TableSchema]) -> DataFrame:
    def read_rows(schema: TableSchema) -> DataFrame:
        return (
            dataset.table(schema)
            .read()
            .selectExpr(
                f"{quote(schema.name)} AS table_name",
                "true AS in_table",
                f"{'Id' if 'Id' in schema.names else 'bigint(NULL)'} AS id",
                f"{count_non_null(map(identifier, schema.columns))} AS n_values",
            )
        )

    return union_all(map(read_rows, schemas))


def _export_rows(dataset: Dataset, schemas: Sequence[TableSchema]) -> DataFrame:
    def read_rows(schema: TableSchema) -> DataFrame:
        export_file = dataset.export_file(schema.name)
        lines = dataset.spark.read.text(
            [export_file.pattern] if export_file.exists() else []
        )
        return lines.selectExpr(
            f"{quote(schema.name)} AS table_name", "true AS in_export"
        )

    return union_all(map(read_rows, schemas))


def _quarantine_rows(dataset: Dataset, schemas: Sequence[TableSchema]) -> DataFrame:
    quarantines = (
        quarantine
        for schema in schemas
        for quarantine in dataset.quarantines(schema.name)
    )
    locations = (quarantine.current().location for quarantine in quarantines)
    paths = (location.pattern for location in locations if location.exists())
    lines = dataset.spark.read.schema("table_name string").parquet(*paths)
    return lines.selectExpr("table_name", "true AS in_quarantine")
