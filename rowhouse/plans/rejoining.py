"""Reassemble dump records split by stray line breaks and load them with the intact records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from rowhouse.concurrency import run_concurrently
from rowhouse.functions.errors import record_errors
from rowhouse.functions.sql import let, quote
from rowhouse.operators.formats import XML
from rowhouse.operators.frames import summarize
from rowhouse.operators.ordered import with_neighbours
from rowhouse.operators.records import parse_lines, row_lines
from rowhouse.operators.skew import lookup_join
from rowhouse.plans.load import Export, OnError, load_table
from rowhouse.schemas import DUMP_SCHEMAS, TableSchema
from rowhouse.sinks.dataset import Dataset
from rowhouse.storage.workspace import materialize, scratch_folder

# Matches from the start of a line to the end of its first element, ignoring markup in quoted values.
_ROW_ELEMENT_PATTERN = quote(
    r"""\A\s*<row(?:[^"'>]++|"[^"]*+"|'[^']*+')*+(?:(?<=/)>|></row\s*>)"""
)

# Inside a record, < is only valid as the start of the closing tag.
_OTHER_MARKUP_PATTERN = quote(r"<(?!/|\z)")


def load_rejoined(
    lines: DataFrame,
    dataset: Dataset,
    schemas: Sequence[TableSchema] = DUMP_SCHEMAS,
    export: Export = Export.FILE,
) -> DataFrame:
    """Load numbered lines, replacing record fragments with the output of ``rejoin_records``.

    Lines that still fail validation are quarantined. Returns the rejoined records.
    """
    export.require_possible(dataset)
    rejoined = rejoin_records(lines, schemas)
    rows = row_lines(lines).select("line_id", "table_name", "file_name", "line")
    # Only unterminated lines can start a split record, so limit the join to that small subset.
    unrecoverable = rows.where(f"line NOT RLIKE {_ROW_ELEMENT_PATTERN}").join(
        rejoined, "line_id", "left_anti"
    )
    repair_results = materialize(unrecoverable.union(rejoined.select(rows.columns)))
    lines_to_load = rows.where(f"line RLIKE {_ROW_ELEMENT_PATTERN}").union(
        repair_results
    )

    def load(schema: TableSchema) -> None:
        table_lines = lines_to_load.where(f"table_name = {quote(schema.name)}")
        load_table(
            table_lines, schema, dataset, on_error=OnError.QUARANTINE, export=export
        )

    run_concurrently(dataset.spark, (partial(load, schema) for schema in schemas))
    return rejoined


def rejoin_records(
    lines: DataFrame, schemas: Sequence[TableSchema] = DUMP_SCHEMAS
) -> DataFrame:
    """Rebuild split records by appending the fewest continuation lines that complete each one.

    Continuation lines are those before the next row line in the same file. Fragments are
    concatenated unchanged, with no separator. Returns the columns
    ``line_id, last_line_id, table_name, file_name, line`` and ``is_clean``.
    """
    with scratch_folder(lines.sparkSession) as scratch:
        continuations = materialize(_find_continuation_lines(lines), scratch)
        stop_id_expr = (
            f"min(if(line RLIKE {_OTHER_MARKUP_PATTERN}, line_id, NULL)) AS stop_id"
        )
        candidates = lookup_join(
            continuations,
            summarize(continuations, ["head_id"], stop_id_expr),
            "head_id",
        )
        fragments = summarize(
            candidates.where("stop_id IS NULL OR line_id < stop_id"),
            ["head_id AS line_id"],
            "sort_array(collect_list(struct(line_id, line))) AS rest",
        )
        head_lines = (
            row_lines(lines)
            .where(f"line NOT RLIKE {_ROW_ELEMENT_PATTERN}")
            .join(fragments, "line_id")
        )
        rejoin_expr = f"inline(array({_rejoined_line_expr()}))"
        rejoined = head_lines.selectExpr(
            "line_id", "table_name", "file_name", rejoin_expr
        )
        is_clean = (
            f"size({record_errors('attrs', 'table_name', schemas)}) = 0 AS is_clean"
        )
        records = parse_lines(rejoined).where("attrs IS NOT NULL")
        return materialize(records.selectExpr("* EXCEPT (attrs)", is_clean))


def _rejoined_line_expr() -> str:
    """Build SQL for a ``last_line_id, line`` struct, appending ``rest`` until the element closes."""
    element_length = f"length(regexp_extract(line || array_join(rest.line, ''), {_ROW_ELEMENT_PATTERN}, 0))"
    merge_expr = "struct(t.lacking - length(piece.line) AS lacking, t.n + int(t.lacking > 0) AS n)"
    aggregate_expr = f"aggregate(rest, struct({element_length} - length(line) lacking, 0 n), (t, piece) -> {merge_expr})"
    result_expr = "struct(array_max(used.line_id) last_line_id, line || array_join(used.line, '') line)"
    return let("used", f"slice(rest, 1, {aggregate_expr}.n)", result_expr)


def _find_continuation_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_id, line, head_id`` for each non-empty, non-row line after a row line.

    ``head_id`` is the ID of the preceding row line. Finding it shuffles only the IDs of the row
    lines, partitioned by file slice.
    """
    is_row = XML.is_row_line("line")
    non_empty = lines.where("line != ''")
    positions = non_empty.selectExpr(
        "file_name", "line_id", f"if({is_row}, line_id, NULL) AS row_id"
    )
    head_ids = with_neighbours(positions, "file_name", ["line_id"], "row_id")
    head_ids = head_ids.where("row_id IS NULL AND previous IS NOT NULL")
    non_row_lines = non_empty.where(f"NOT {is_row}").select("line_id", "line")
    return non_row_lines.join(
        head_ids.selectExpr("line_id", "previous AS head_id"), "line_id"
    )
