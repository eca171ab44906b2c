"""Incrementally update a dataset from a newer dump, without a full reload."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from rowhouse.functions.sql import identifier, is_one_of, total
from rowhouse.operators.frames import literal_frame, summarize, union_with_label
from rowhouse.operators.merge import (
    init_scd2,
    latest_per_key,
    find_new_rows,
    merge_scd2,
    upsert,
)
from rowhouse.operators.records import accepted
from rowhouse.plans.export import complete_export
from rowhouse.plans.load import Export, checked_once, select_quarantine_rows, with_month
from rowhouse.schemas import TableSchema, snake_case
from rowhouse.sinks.dataset import MONTH, Dataset
from rowhouse.sinks.tables import Table
from rowhouse.sources.text_files import read_lines, require_file
from rowhouse.storage.location import AnyPath, Location
from rowhouse.storage.workspace import (
    archive_superseded,
    materialize,
    materialize_measured,
    scratch_folder,
    staging,
)

_MONTH_REPORT_SCHEMA = (
    "month: string, action: string, rows_before: bigint, rows_after: bigint"
)


def upsert_file(
    input_dir: AnyPath,
    schema: TableSchema,
    base_dataset: Dataset,
    target_dataset: Dataset,
    export: Export = Export.FILE,
) -> DataFrame:
    """Upsert a newer dump file into a copy of a table in ``target_dataset``, and return the result.

    Rows missing from the dump are kept. ``base_dataset`` holds the original table and is only
    read, so an interrupted run cannot corrupt it.
    """
    export.require_possible(target_dataset)
    target_table = target_dataset.table(schema)
    target_table.require_empty()
    with incoming_rows(
        _read_numbered_lines(input_dir, schema, target_dataset), schema, target_dataset
    ) as incoming_df:
        merged_df = upsert(base_dataset.read(schema), incoming_df, "id").drop("action")
        target_dataset.withdraw_export(schema.name)
        target_table.write_if_empty(merged_df.toDF(*schema.columns))
    complete_export(target_dataset, schema, export)
    return target_table.read()


def append_file(
    input_dir: AnyPath,
    schema: TableSchema,
    dataset: Dataset,
    export: Export = Export.FILE,
) -> DataFrame:
    """Run ``append_lines`` on a table's file from a newer dump."""
    return append_lines(
        _read_numbered_lines(input_dir, schema, dataset), schema, dataset, export
    )


def append_lines(
    lines: DataFrame,
    schema: TableSchema,
    dataset: Dataset,
    export: Export = Export.FILE,
) -> DataFrame:
    """Append the new rows from a newer dump's numbered lines to a table, and return them.

    Rejected lines go to a separate quarantine, and the table's export is refreshed.
    This is idempotent: appending the same dump again is a no-op.
    """
    export.require_possible(dataset)
    table = dataset.loaded_table(schema)
    with incoming_rows(lines, schema, dataset) as incoming_df:
        invalidate_export = partial(dataset.withdraw_export, schema.name)
        appended_df = append_missing(
            table, incoming_df.toDF(*schema.columns), invalidate_export
        )
    complete_export(dataset, schema, export)
    return appended_df


def latest_rows_by_id(clean_df: DataFrame) -> DataFrame:
    """Rename columns to snake case and deduplicate by id, keeping the highest ``line_id``."""
    renamed_df = clean_df.toDF(*map(snake_case, clean_df.columns))
    return latest_per_key(renamed_df, ["id"], order="line_id")


@contextmanager
def incoming_rows(
    lines: DataFrame, schema: TableSchema, dataset: Dataset
) -> Iterator[DataFrame]:
    """Validate numbered dump lines, quarantine the rejects, and yield ``latest_rows_by_id``.

    The quarantine is keyed by the dump's content hash, regardless of its path. A dump therefore
    never overwrites another dump's rejects, and reprocessing it does not re-quarantine rows that
    were already recovered.
    """
    with checked_once(
        lines.selectExpr("*", "xxhash64(line) AS line_hash"), schema
    ) as validated_df:
        content_hash = validated_df.selectExpr(
            total("CAST(line_hash AS decimal(28))")
        ).first()[0]
        quarantine = dataset.update_quarantine(
            schema.name, f"{int(content_hash) % 2**64:016x}"
        )
        if not quarantine.current().location.exists():
            quarantine.replace(select_quarantine_rows(validated_df, "line_id"))
        yield latest_rows_by_id(accepted(validated_df, "line_id"))


def append_missing(
    table: Table, source_df: DataFrame, before_append: Callable[[], None] = lambda: None
) -> DataFrame:
    """Append the rows whose id is not in the table, regardless of their age, and return them.

    Existing files are not modified. New rows are found by comparing against the table itself, so
    the job is safe to retry at any point. ``before_append`` is called only if there are new rows.
    """
    table.finish_appends()
    batch_name = table.next_batch_name()
    with scratch_folder(source_df.sparkSession) as scratch_dir:
        new_rows_df = find_new_rows(table.read(), source_df, "id")
        new_rows_df, n_new_rows = materialize_measured(
            new_rows_df, scratch_dir, "count(*)"
        )
        if n_new_rows:
            before_append()
            table.append_once(new_rows_df, batch_name)
    return table.read(batch_name)


def refresh_months(
    table: Table, source_df: DataFrame, time_column: str, archive_dir: Location
) -> DataFrame:
    """Sync a month-partitioned table to match ``source_df``, rewriting only changed partitions.

    Returns each month's ``action`` and its row counts before and after. Replaced and dropped
    partitions are moved to ``archive_dir``. Rerunning completes an interrupted refresh.
    """
    with staging(table.location.parent) as staging_dir:
        incoming_df = materialize(with_month(source_df, time_column), staging_dir)
        # Safe to collect: there is only one row per calendar month.
        report_rows = [
            row.asDict() for row in compare_months(table.read(), incoming_df).collect()
        ]
        actions = {row[MONTH]: row["action"] for row in report_rows}
        months_to_write = [
            month
            for month, action in actions.items()
            if action in ("added", "replaced")
        ]
        staged_table = replace(table, location=staging_dir / "months")
        if months_to_write:
            staged_table.write_if_empty(
                incoming_df.where(is_one_of(MONTH, months_to_write))
            )
        for month, action in actions.items():
            partition_dir = f"{MONTH}={month}"
            if action in ("replaced", "dropped"):
                archive_superseded(table.location / partition_dir, archive_dir)
            if action in ("replaced", "added"):
                (staged_table.location / partition_dir).move_to(
                    table.location / partition_dir
                )
    return literal_frame(source_df.sparkSession, report_rows, _MONTH_REPORT_SCHEMA)


def compare_months(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compare rows by month, counting duplicates, and return each month's action and row counts."""
    row_counts_df = summarize(
        union_with_label({"stored": existing_df, "wanted": incoming_df}, "side"),
        map(identifier, existing_df.columns),
        "count_if(side = 'stored') AS n_stored",
        "count_if(side = 'wanted') AS n_wanted",
    )
    action_expr = """CASE
        WHEN sum(n_stored) = 0 THEN 'added'
        WHEN sum(n_wanted) = 0 THEN 'dropped'
        WHEN every(n_stored = n_wanted) THEN 'kept'
        ELSE 'replaced' END"""
    return summarize(
        row_counts_df,
        [MONTH],
        f"{action_expr} AS action",
        "sum(n_stored) AS rows_before",
        "sum(n_wanted) AS rows_after",
    )


def apply_snapshot(
    history_dir: Location, snapshot_df: DataFrame, key: str, snapshot_date: date
) -> DataFrame:
    """Merge a dated snapshot into the SCD Type 2 table under ``history_dir``, and return the table.

    The table is stored once per snapshot, in a folder named after its date. Reapplying the latest
    snapshot is therefore a no-op, and applying an earlier one raises ``ValueError``.
    """
    snapshot_dirs = history_dir.children()
    if snapshot_dirs and snapshot_dirs[-1].name > snapshot_date.isoformat():
        raise ValueError(
            f"{history_dir} already holds the later snapshot of {snapshot_dirs[-1].name}"
        )
    versions_df = init_scd2(snapshot_df, key, snapshot_date)
    target_table = Table(history_dir / snapshot_date.isoformat(), versions_df.schema)
    if not target_table.location.exists():
        if snapshot_dirs:
            versions_df = merge_scd2(
                Table(snapshot_dirs[-1], target_table.schema).read(),
                snapshot_df,
                key,
                snapshot_date,
            )
        target_table.write_if_empty(versions_df)
    return target_table.read()


def _read_numbered_lines(
    input_dir: AnyPath, schema: TableSchema, dataset: Dataset
) -> DataFrame:
    file = require_file(Location.of(dataset.spark, input_dir), schema.name)
    return read_lines(file, schema.name, numbered=True)
