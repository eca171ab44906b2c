"""Incrementally load and validate a dump from a stream of ``line_id, file_name, line``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowhouse.concurrency import run_concurrently
from rowhouse.operators.formats import XML
from rowhouse.operators.frames import cached, summarize
from rowhouse.operators.records import accepted, find_rejected_lines
from rowhouse.plans.export import complete_export
from rowhouse.plans.load import (
    Export,
    checked_once,
    select_export_rows,
    select_quarantine_rows,
)
from rowhouse.schemas import DUMP_SCHEMAS, TableSchema
from rowhouse.sinks.dataset import Dataset
from rowhouse.sinks.tables import append_files_once
from rowhouse.sources.data_folder import filter_table_lines
from rowhouse.storage.location import Location
from rowhouse.streaming.runner import CATCH_UP, Runner, batch_name
from rowhouse.streaming.upserts import UpsertTable


def ingest_stream(
    lines: DataFrame,
    dataset: Dataset,
    schemas: Sequence[TableSchema] = DUMP_SCHEMAS,
    runner: Runner = CATCH_UP,
) -> StreamingQuery:
    """Append incoming lines to the dataset's tables, exports and quarantine tables.

    Exports grow incrementally, so each is a folder of part files. Once the job has caught up, the
    dataset can be verified and released like any other.
    """
    for schema in schemas:
        _open_for_appends(dataset, schema)
    write_batch = partial(append_batch, dataset=dataset, schemas=schemas)
    return runner.start(lines, write_batch, dataset.root)


def _open_for_appends(dataset: Dataset, schema: TableSchema) -> None:
    """Ensure the table and its export both exist as folders, even if no data arrives."""
    table = dataset.table(schema)
    export = dataset.export_file(schema.name)
    table.location.make_folder()
    if not export.is_folder():
        dataset.withdraw_export(schema.name)
        if table.has_rows():
            complete_export(dataset, schema, Export.PARTS)
        export.make_folder()


def append_batch(
    lines: DataFrame,
    batch_id: int,
    dataset: Dataset,
    schemas: Sequence[TableSchema] = DUMP_SCHEMAS,
) -> None:
    """Append a micro-batch to each output that does not already contain it.

    Filters are not pushed down to a micro-batch's source, so it is read once and cached for all
    tables.
    """
    batch_label = batch_name(batch_id)

    def append_export(objects: DataFrame, table: str) -> None:
        append_files_once(
            dataset.export_file(table),
            batch_label,
            partial(Export.PARTS.write, objects),
        )

    def append_table(schema: TableSchema) -> None:
        quarantine = dataset.quarantine(schema.name).current()
        with checked_once(
            filter_table_lines(batch_df, [schema.name]), schema, export=True
        ) as validated_df:
            # The first write parses the lines. The other two reuse the cached result.
            dataset.table(schema).append_once(accepted(validated_df), batch_label)
            writes = [
                partial(
                    quarantine.append_once,
                    select_quarantine_rows(validated_df),
                    batch_label,
                ),
                partial(append_export, select_export_rows(validated_df), schema.name),
            ]
            run_concurrently(dataset.spark, writes)

    table_lines = filter_table_lines(
        lines.select("file_name", "line"), [schema.name for schema in schemas]
    )
    with cached(table_lines.drop("table_name")) as batch_df:
        file_names = {
            row.file_name for row in batch_df.select("file_name").distinct().collect()
        }
        batch_schemas = (
            schema for schema in schemas if XML.file_name(schema.name) in file_names
        )
        run_concurrently(
            dataset.spark, (partial(append_table, schema) for schema in batch_schemas)
        )


def error_counts(output: Location) -> UpsertTable:
    """Return the table that ``count_errors`` maintains under ``output``."""
    columns = """table_name string, reason string, location string,
        n_errors bigint, first_line_id bigint, last_line_id bigint"""
    return UpsertTable(
        output / "error_counts", columns, ("table_name", "reason", "location")
    )


def count_errors(
    lines: DataFrame,
    output: Location,
    schemas: Sequence[TableSchema] = DUMP_SCHEMAS,
    runner: Runner = CATCH_UP,
) -> StreamingQuery:
    """Maintain error counts per table, reason and attribute to catch data quality issues early."""
    rejected_lines = find_rejected_lines(
        filter_table_lines(lines, [schema.name for schema in schemas]), schemas
    )
    counts = summarize(
        rejected_lines.selectExpr("table_name", "line_id", "inline(errors)"),
        ["table_name", "reason", "coalesce(location, '') AS location"],
        "count(*) AS n_errors",
        "min(line_id) AS first_line_id",
        "max(line_id) AS last_line_id",
    )
    return runner.start(counts, error_counts(output).upsert, output, "update")
