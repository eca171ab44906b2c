"""Reprocess quarantined records and load those that are recoverable."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowhouse.operators.formats import JSONL, XML
from rowhouse.operators.frames import union_all
from rowhouse.operators.merge import latest_per_key, find_new_rows
from rowhouse.operators.records import validate_lines
from rowhouse.plans.export import complete_export
from rowhouse.plans.load import Export
from rowhouse.schemas import TableSchema
from rowhouse.sinks.dataset import Dataset
from rowhouse.sinks.tables import VersionedTable
from rowhouse.storage.workspace import materialize_measured


def replay_quarantine(
    dataset: Dataset, schema: TableSchema, export: Export = Export.FILE
) -> DataFrame:
    """Move recoverable records from the quarantine to the table.

    A record is recovered if its required values are all valid. Its undeclared attributes are
    dropped and its invalid values become null; the returned rows count them in ``n_dropped`` and
    ``n_nulled``. The table's export is then refreshed.

    After a plain load, every recovered record is appended without deduplication, like the valid
    records before it. If the table has been updated from later dumps, only missing IDs are
    inserted, using the last matching line from the most recent dump that contains each ID.
    """
    export.require_possible(dataset)
    dataset.loaded_table(schema).finish_appends()
    quarantines = dataset.quarantines(schema.name)
    recovered = [
        _replay_single_quarantine(q, dataset, schema, len(quarantines) > 1)
        for q in quarantines[::-1]
    ]
    complete_export(dataset, schema, export)
    return union_all(recovered)


def _replay_single_quarantine(
    quarantine: VersionedTable, dataset: Dataset, schema: TableSchema, deduplicate: bool
) -> DataFrame:
    """Replay one quarantine, whose lines all come from a single dump or release file.

    The batch is named after the quarantine version being replayed, making the append idempotent.
    A replay interrupted before the next version is written can be retried without duplicates.
    """
    table = dataset.table(schema)
    snapshot = quarantine.current()
    lines = snapshot.read()
    is_release = any(
        JSONL.extension in name for (name,) in lines.select("file_name").head(1)
    )
    validated = validate_lines(lines, schema, JSONL if is_release else XML)
    order_expr = (
        "line_id" if "line_id" in lines.columns else "xxhash64(line) AS line_id"
    )
    error_count_exprs = ("n_unknown AS n_dropped", "n_invalid AS n_nulled")
    recoverable = validated.where("is_complete").selectExpr(
        "typed.*", *error_count_exprs, order_expr
    )
    recovered, n_recoverable = materialize_measured(recoverable, None, "count(*)")

    n_new = n_recoverable
    if deduplicate and n_recoverable:
        new_rows = find_new_rows(
            table.read(), latest_per_key(recovered, ["Id"], "line_id"), "Id"
        )
        recovered, n_new = materialize_measured(new_rows, None, "count(*)")
    recovered = recovered.drop("line_id")
    if n_new:
        dataset.withdraw_export(schema.name)
        batch = f"replay-{quarantine.location.name}-{snapshot.location.name}"
        table.append_once(recovered.to(table.read().schema), batch)
    if n_recoverable:
        quarantine.replace(validated.where("NOT is_complete").select(lines.columns))
    return recovered
