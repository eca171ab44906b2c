"""Export raw records and typed tables in the release format, where every value is a string."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from rowhouse.functions.errors import malformed_errors
from rowhouse.functions.values import record_json, row_to_json
from rowhouse.operators.frames import cached
from rowhouse.operators.records import parse_lines
from rowhouse.plans.load import Export, select_export_rows
from rowhouse.schemas import TableSchema
from rowhouse.sinks.dataset import Dataset
from rowhouse.sinks.tables import VersionedTable
from rowhouse.sinks.text_files import write_jsonl_shards
from rowhouse.storage.location import Location

Written = TypeVar("Written")


def export_records(
    lines: DataFrame, write: Callable[[DataFrame], Written], quarantine: VersionedTable
) -> Written:
    """Pass a dump file's records to ``write`` as JSON strings, and quarantine malformed lines.

    No schema is applied, so every well-formed record is exported.
    """
    json_df = parse_lines(lines).selectExpr(
        "table_name",
        "file_name",
        f"{record_json('attrs')} AS json",
        "if(attrs IS NULL, line, NULL) AS line",
    )
    with cached(json_df) as records:
        malformed_df = records.where("json IS NULL")
        quarantine.replace(
            malformed_df.selectExpr("* EXCEPT (json)", f"{malformed_errors()} errors")
        )
        return write(select_export_rows(records))


def export_table(
    rows: DataFrame, schema: TableSchema, folder: Location, num_shards: int = 0
) -> list[Location]:
    """Write typed rows as JSONL that round-trips on load. Columns must be in schema order."""
    return write_jsonl_shards(
        _to_json_rows(rows, schema), folder / schema.name, num_shards
    )


def complete_export(
    dataset: Dataset, schema: TableSchema, mode: Export = Export.FILE
) -> None:
    """Regenerate a table's export from its stored rows if it is missing, e.g. after an update."""
    target = dataset.export_file(schema.name)
    if mode is not Export.NONE and not target.exists():
        mode.write(_to_json_rows(dataset.read(schema), schema), target)


def _to_json_rows(rows: DataFrame, schema: TableSchema) -> DataFrame:
    return rows.toDF(*schema.columns).selectExpr(f"{row_to_json(schema)} AS json")
