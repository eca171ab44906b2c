"""Load one table: parse its lines once, then write the typed table, export and quarantine."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

from rowhouse.concurrency import run_concurrently
from rowhouse.functions.sql import identifier, total
from rowhouse.functions.times import month_label
from rowhouse.operators.formats import XML, RecordFormat
from rowhouse.operators.frames import cached
from rowhouse.operators.records import (
    accepted,
    validate_lines,
    explode_errors,
    errors_expr,
    raw_json_expr,
)
from rowhouse.schemas import TableSchema
from rowhouse.sinks.dataset import MONTH, QUARANTINE_COLUMNS, Dataset
from rowhouse.sinks.text_files import write_single_file
from rowhouse.storage.joining import require_joinable
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import staging

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"


class OnError(str, Enum):
    """How a load handles rejected lines. Both modes write them to the quarantine."""

    FAIL = "fail"
    QUARANTINE = "quarantine"


class Export(str, Enum):
    """Output layout of ``<Table>.jsonl``. ``PARTS`` writes a folder, which suits object stores."""

    FILE = "file"
    PARTS = "parts"
    NONE = "none"

    @classmethod
    def of(cls, in_parts: bool) -> Export:
        return cls.PARTS if in_parts else cls.FILE

    def require_possible(self, dataset: Dataset) -> None:
        if self is Export.FILE:
            require_joinable(dataset.root)

    def write(self, json_df: DataFrame, target: Location) -> None:
        write_single_file(json_df, target, in_parts=self is Export.PARTS)


@dataclass(frozen=True)
class LoadResult:
    """Load status and input counts for one table. Counts are ``None`` if it was skipped."""

    table_name: str
    status: str
    n_clean: int | None = None
    n_rejected: int | None = None
    n_errors: int | None = None


class LoadFailedError(RuntimeError):
    """Raised when validation fails under ``OnError.FAIL``. ``errors`` has one row per error."""

    def __init__(self, result: LoadResult, errors: DataFrame) -> None:
        super().__init__(
            f"{result.table_name}: {result.n_errors} errors in {result.n_rejected} lines;"
            " no row was loaded, and the quarantine lists them"
        )
        self.result = result
        self.errors = errors


@contextmanager
def checked_once(
    lines: DataFrame,
    schema: TableSchema,
    record_format: RecordFormat = XML,
    export: bool = False,
) -> Iterator[DataFrame]:
    """Yield ``validate_lines`` results, cached for reuse. Only rejected rows keep the raw line."""
    validated_df = validate_lines(lines, schema, record_format).selectExpr(
        *(column for column in lines.columns if column != "line"),
        "is_clean",
        "typed",
        f"{errors_expr(schema)} AS errors",
        "if(is_clean, NULL, line) AS line",
        *([f"{raw_json_expr(schema)} AS json"] if export else []),
    )
    with cached(validated_df):
        yield validated_df


def select_quarantine_rows(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the rows to quarantine from the output of ``checked_once``."""
    return validated_df.where("errors IS NOT NULL").select(
        *QUARANTINE_COLUMNS, *extra_columns
    )


def select_export_rows(validated_df: DataFrame) -> DataFrame:
    """Select the JSON string of each well-formed line from the output of ``checked_once``."""
    return validated_df.where("json IS NOT NULL").select("json")


def with_month(df: DataFrame, time_column: str) -> DataFrame:
    """Add the month partition column, derived from ``time_column``."""
    return df.selectExpr("*", f"{month_label(identifier(time_column))} AS {MONTH}")


def load_table(
    lines: DataFrame,
    schema: TableSchema,
    dataset: Dataset,
    *,
    record_format: RecordFormat = XML,
    on_error: OnError = OnError.FAIL,
    export: Export = Export.FILE,
    by_month_of: str | None = None,
    resume: bool = False,
) -> LoadResult:
    """Atomically load the lines of one file into the dataset.

    Valid records go to the table, which must be absent or empty. The export keeps every record's
    raw values, so ``007`` stays ``"007"`` and undeclared attributes are preserved. The export is
    moved into place last, so it also serves as the completion marker.

    With ``resume``, a non-empty table is assumed to come from an interrupted run of the same
    load. It is kept, and only the other outputs are written.
    """
    table = dataset.monthly_table(schema) if by_month_of else dataset.table(schema)
    quarantine = dataset.quarantine(schema.name)
    export_file = dataset.export_file(schema.name)
    export = Export(export)
    export.require_possible(dataset)
    should_export = export is not Export.NONE
    if resume:
        table.finish_appends()
    else:
        table.require_empty()
    if should_export:
        dataset.withdraw_export(schema.name)

    with checked_once(
        lines, schema, record_format, export=should_export
    ) as validated_df:
        agg_exprs = ["count_if(is_clean)", "count(errors)", total("array_size(errors)")]
        n_clean, n_rejected, n_errors = validated_df.selectExpr(*agg_exprs).collect()[0]
        if n_errors and OnError(on_error) is OnError.FAIL:
            errors = explode_errors(
                quarantine.replace(select_quarantine_rows(validated_df)).read()
            )
            result = LoadResult(schema.name, FAILED, n_clean, n_rejected, n_errors)
            raise LoadFailedError(result, errors)

        clean_df = (
            with_month(accepted(validated_df), by_month_of)
            if by_month_of
            else accepted(validated_df)
        )
        with staging(dataset.root) as staging_dir:
            staged_export = staging_dir / export_file.name
            writes = []
            if not (resume and table.has_rows()):
                writes.append(lambda: table.write_if_empty(clean_df))
            if n_rejected or quarantine.location.exists():
                writes.append(
                    lambda: quarantine.replace(select_quarantine_rows(validated_df))
                )
            if should_export:
                writes.append(
                    lambda: export.write(
                        select_export_rows(validated_df), staged_export
                    )
                )
            run_concurrently(dataset.spark, writes)
            if should_export:
                staged_export.move_to(export_file)
    return LoadResult(schema.name, LOADED, n_clean, n_rejected, n_errors)
