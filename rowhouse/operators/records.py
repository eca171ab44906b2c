"""Parse text lines into records, and validate them to produce typed rows and errors.

A *row line* is a line that looks like a data row. A row line that parses is a *record*, a map of
attribute names to strings; the others are *malformed*. A record that matches its table's schema is
*clean*, and every other row line is *rejected*.

The functions take a DataFrame with a ``line`` column, plus ``table_name`` if they accept multiple
schemas. They preserve its other columns, parse each line once and never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.errors import record_errors
from rowhouse.functions.screening import passes_fast_validation
from rowhouse.functions.sql import (
    typed_literal,
    count_non_null,
    identifier,
    let,
    quote,
    struct_of,
)
from rowhouse.functions.values import record_json, try_cast_value
from rowhouse.operators.formats import XML, RecordFormat
from rowhouse.operators.frames import with_column_no_pushdown
from rowhouse.schemas import STRING, TableSchema

# With more casts than this, the generated method would be too large for the JVM to compile.
_CASTS_PER_STEP = 9


def row_lines(lines: DataFrame, record_format: RecordFormat = XML) -> DataFrame:
    """Filter out prologs, root tags, blank lines and any other non-data lines."""
    return lines.where(record_format.is_row_line("line"))


def parse_lines(lines: DataFrame, record_format: RecordFormat = XML) -> DataFrame:
    """Parse each row line's attributes into ``attrs``, which is null for a malformed line."""
    attributes = record_format.attributes("line")
    return with_column_no_pushdown(row_lines(lines, record_format), "attrs", attributes)


def explode_attributes(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one ``name, value`` row per record attribute, including undeclared attributes."""
    return parsed_df.selectExpr(*keep_cols, "explode(attrs) AS (name, value)")


def validate_lines(
    lines: DataFrame, schema: TableSchema, record_format: RecordFormat = XML
) -> DataFrame:
    """Cast and validate one table's row lines, returning all of them with these added columns:

    * ``typed``: the declared columns as a struct, with null for missing and invalid values.
    * ``n_invalid``, ``n_unknown``: the number of invalid and of undeclared attributes.
    * ``is_record``: whether the line is well-formed.
    * ``is_complete``: whether it is well-formed and every required column has a value.
    * ``is_clean``: whether it is complete and has no invalid or undeclared attributes.
    * ``cells``: the raw attributes, used by ``errors_expr`` and ``raw_json_expr``.
    """
    cells = record_format.cells("line", schema.names)
    df = with_column_no_pushdown(row_lines(lines, record_format), "cells", cells)

    raw_exprs = _raw_value_exprs(schema)
    typed_exprs = dict(raw_exprs)
    cast_fields = [field for field in schema.fields if field.type != STRING]
    for start in range(0, len(cast_fields), _CASTS_PER_STEP):
        batch_col, fields = (
            f"values{start}",
            cast_fields[start : start + _CASTS_PER_STEP],
        )
        casts = ", ".join(
            try_cast_value(raw_exprs[field.name], field.type) for field in fields
        )
        df = with_column_no_pushdown(df, batch_col, F.expr(f"struct({casts})"))
        typed_exprs |= {
            field.name: f"{batch_col}.col{i}" for i, field in enumerate(fields, start=1)
        }

    n_present = count_non_null(raw_exprs[field.name] for field in cast_fields)
    n_valid = count_non_null(typed_exprs[field.name] for field in cast_fields)
    required_exprs = ["cells.others", *(typed_exprs[name] for name in schema.required)]
    is_complete = " AND ".join(f"{expr} IS NOT NULL" for expr in required_exprs)
    return df.selectExpr(
        *map(identifier, lines.columns),
        "cells",
        f"{struct_of(dict(zip(schema.columns, typed_exprs.values())))} AS typed",
        f"bigint({n_present} - {n_valid}) AS n_invalid",
        "bigint(size(cells.others)) AS n_unknown",
        "cells.others IS NOT NULL AS is_record",
        f"{is_complete} AS is_complete",
        f"{is_complete} AND {n_present} = {n_valid} AND size(cells.others) = 0 AS is_clean",
    )


def errors_expr(schema: TableSchema) -> str:
    """Build an expression for a validated line's errors, which is null if the line is clean."""
    errors = record_errors("attrs", quote(schema.name), [schema])
    return f"if(is_clean, NULL, {let('attrs', _attribute_map_expr(schema), errors)})"


def raw_json_expr(schema: TableSchema) -> str:
    """Build an expression for a validated line's raw strings as JSON, null if it is malformed."""
    declared_json, full_json = map(
        record_json, (struct_of(_raw_value_exprs(schema)), _attribute_map_expr(schema))
    )
    return f"if(n_unknown = 0, {declared_json}, {full_json})"


def parse_clean_rows(
    lines: DataFrame,
    schema: TableSchema,
    *keep_cols: str,
    record_format: RecordFormat = XML,
) -> DataFrame:
    """Parse lines and return the clean records as typed rows, with ``keep_cols`` first."""
    return accepted(validate_lines(lines, schema, record_format), *keep_cols)


def accepted(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the typed rows of the lines that passed validation."""
    return validated_df.where("is_clean").selectExpr(*keep_cols, "typed.*")


def find_rejected_lines(
    lines: DataFrame, schemas: Sequence[TableSchema], record_format: RecordFormat = XML
) -> DataFrame:
    """Return the rejected lines and their ``errors`` for any number of tables in a single scan."""
    if record_format is XML:
        lines = lines.where(
            f"NOT {passes_fast_validation('line', 'table_name', schemas)}"
        )
    errors = F.expr(record_errors("attrs", "table_name", schemas))
    validated_df = with_column_no_pushdown(
        parse_lines(lines, record_format), "errors", errors
    )
    return validated_df.where("size(errors) > 0").drop("attrs")


def explode_errors(rejected_df: DataFrame) -> DataFrame:
    """Explode ``errors`` into one row per error, with the offending line as ``record``."""
    return rejected_df.selectExpr(
        "table_name", "file_name", "inline(errors)", "line AS record"
    )


def _raw_value_exprs(schema: TableSchema) -> dict[str, str]:
    return {
        name: f"get(cells.texts, {index})" for index, name in enumerate(schema.names)
    }


def _attribute_map_expr(schema: TableSchema) -> str:
    declared_map = (
        f"map_from_arrays({typed_literal(schema.names, 'array<string>')}, cells.texts)"
    )
    return f"map_concat(map_filter({declared_map}, (name, text) -> text IS NOT NULL), cells.others)"
