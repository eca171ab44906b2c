"""Verify before publishing that the exports round-trip to the rows of the typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowhouse.functions.fingerprints import row_hashes
from rowhouse.functions.sql import identifier, quote, total
from rowhouse.functions.values import record_json
from rowhouse.operators.formats import JSONL
from rowhouse.operators.frames import summarize, summarize_with_empty_groups, union_all
from rowhouse.operators.records import validate_lines
from rowhouse.schemas import DUMP_SCHEMAS, TableSchema
from rowhouse.sinks.dataset import Dataset
from rowhouse.sinks.tables import Table
from rowhouse.sources.text_files import read_lines, require_file
from rowhouse.storage.location import AnyPath, Location
from rowhouse.storage.workspace import materialize

_ROW_MATCH_KEYS = ["table_name", "is_clean", "hash1", "hash2"]


def verify_release(
    dataset: Dataset,
    export_dir: AnyPath,
    unmatched_dir: AnyPath,
    schemas: Sequence[TableSchema] = DUMP_SCHEMAS,
) -> DataFrame:
    """Parse the exports into typed rows and reconcile them one-to-one with the table rows.

    Only a 128-bit hash of each row is shuffled. If any rows are unmatched, a second pass writes
    them to ``unmatched_dir`` with their source, ``side``, and their count, ``n_rows``.
    """
    export_folder = Location.of(dataset.spark, export_dir)
    hashed_rows = union_all(
        _union_table_and_export(dataset, export_folder, schema) for schema in schemas
    )
    hash_counts = summarize(
        hashed_rows,
        _ROW_MATCH_KEYS,
        "count_if(side = 'table') AS in_table",
        "count_if(side = 'export') AS in_export",
    )
    report = summarize_with_empty_groups(
        hash_counts,
        "table_name",
        (schema.name for schema in schemas),
        f"{total('in_table')} AS n_table_rows",
        f"{total('in_export')} AS n_exported",
        f"{total('if(is_clean, 0, in_export)')} AS n_export_rejected",
        f"{total('least(in_table, in_export)')} AS n_matched",
        f"{total('if(is_clean, abs(in_table - in_export), 0)')} AS n_unmatched",
    )
    report = materialize(report)
    if not report.where("n_unmatched > 0").isEmpty():
        unmatched = _unmatched_rows(hashed_rows, hash_counts)
        Table(
            Location.of(dataset.spark, unmatched_dir), unmatched.schema
        ).write_if_empty(unmatched)
    return report


def _union_table_and_export(
    dataset: Dataset, export_folder: Location, schema: TableSchema
) -> DataFrame:
    lines = read_lines(require_file(export_folder, schema.name, JSONL), schema.name)
    sides = {
        "table": dataset.table(schema)
        .read()
        .selectExpr("true AS is_clean", "struct(*) AS typed"),
        "export": validate_lines(lines, schema, JSONL),
    }
    return union_all(
        df.selectExpr(
            f"{quote(schema.name)} AS table_name",
            f"{quote(side)} AS side",
            "is_clean",
            *row_hashes(f"typed.{identifier(column)}" for column in schema.columns),
            f"{record_json('typed')} AS row",
        )
        for side, df in sides.items()
    )


def _unmatched_rows(hashed_rows: DataFrame, hash_counts: DataFrame) -> DataFrame:
    count_mismatches = hash_counts.where(
        "is_clean AND in_table != in_export"
    ).selectExpr(
        *_ROW_MATCH_KEYS,
        "if(in_table > in_export, 'table', 'export') AS side",
        "abs(in_table - in_export) AS n_rows",
    )
    unmatched = hashed_rows.join(count_mismatches, [*_ROW_MATCH_KEYS, "side"])
    return unmatched.select("table_name", "side", "row", "n_rows").distinct()
