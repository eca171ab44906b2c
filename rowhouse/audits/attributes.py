"""Profile the attribute names and values observed in a dump's records.

Each report scans all tables once and uses partial aggregation, so only one row per task, table
and attribute name is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from rowhouse.functions.sql import typed_literal, quote
from rowhouse.functions.values import by_declared_type, is_valid
from rowhouse.operators.frames import literal_frame, summarize, union_all
from rowhouse.operators.records import explode_attributes, parse_lines
from rowhouse.schemas import (
    BOOLEAN,
    DATETIME,
    DUMP_SCHEMAS,
    INTEGER,
    NULLABLE,
    REQUIRED,
    STRING,
    Field,
    TableSchema,
)
from rowhouse.storage.location import Location

# An HLL sketch with 2^14 registers takes 16 KB and has a standard error below 1%.
HLL_PRECISION = 14

# No real dump has this many columns. Exceeding the limit means the attribute names contain data.
MAX_COLUMNS = 100_000

# Type inference precedence: "1" is inferred as an integer rather than a boolean.
_CANDIDATE_TYPES = (INTEGER, BOOLEAN, DATETIME)

# Count each record once, by its first attribute or by its null row if it has no attributes.
_COUNT_RECORDS = "count_if(position = 0) AS n_first"
_TABLE_RECORD_COUNT = "sum(n_first) OVER (PARTITION BY table_name)"


def missing_required(
    lines: DataFrame, schemas: Sequence[TableSchema] = DUMP_SCHEMAS
) -> DataFrame:
    """Count the records missing each required column and flag tables that must be rejected."""
    required = typed_literal(
        {s.name: s.required for s in schemas}, "map<string,array<string>>"
    )
    checks = _parse_records(lines).selectExpr(
        "table_name", "attrs", f"explode({required}[table_name]) AS column_name"
    )
    declared = literal_frame(
        lines.sparkSession,
        (
            {"table_name": s.name, "column_name": name}
            for s in schemas
            for name in s.required
        ),
        "table_name: string, column_name: string",
    )
    missing_flags = checks.selectExpr(
        *declared.columns, "attrs[column_name] IS NULL AS lacks"
    )
    counts = summarize(
        union_all([missing_flags, declared]),
        declared.columns,
        "count(lacks) AS n_records",
        "count_if(lacks) AS n_missing",
    )
    return counts.selectExpr(
        "*", "any(n_missing > 0) OVER (PARTITION BY table_name) table_refused"
    )


def detect_schema_drift(
    lines: DataFrame, schemas: Sequence[TableSchema] = DUMP_SCHEMAS
) -> DataFrame:
    """Count present, absent, empty and invalid values for each declared or observed attribute."""
    by_type = partial(by_declared_type, "table_name", "attribute", schemas)
    observed = _explode_attributes(lines, "line_id").selectExpr(
        "table_name",
        "attribute",
        "position",
        "line_id",
        "value = '' AS is_empty",
        f"NOT {by_type(partial(is_valid, 'value'))} AS is_invalid",
    )
    declared = literal_frame(
        lines.sparkSession,
        (
            {"table_name": s.name, "attribute": name}
            for s in schemas
            for name in s.names
        ),
        "table_name: string, attribute: string",
    )
    counts = summarize(
        union_all([observed, declared]),
        declared.columns,
        _COUNT_RECORDS,
        "count(is_empty) AS n_present",
        "count_if(is_empty) AS n_empty",
        "count_if(is_invalid) AS n_invalid",
        "min(line_id) AS first_line_id",
    )
    report = counts.selectExpr(
        "table_name",
        "attribute",
        f"""CASE WHEN {by_type(quote)} IS NULL THEN 'undeclared'
            WHEN n_present = 0 THEN 'unused' ELSE 'declared' END AS status""",
        "n_present",
        f"{_TABLE_RECORD_COUNT} - n_present AS n_absent",
        "n_empty",
        "n_invalid",
        "first_line_id",
    )
    return report.where("attribute IS NOT NULL")


def infer_fields(lines: DataFrame, min_share: float = 0.95) -> DataFrame:
    """Infer the type and mode of each observed attribute from its values.

    The first candidate type that matches at least ``min_share`` of the values is used.
    ``mean_position`` is the attribute's average position within a record.
    """
    match_counts = (
        f"count_if({is_valid('value', dtype)}) AS n_{dtype}"
        for dtype in _CANDIDATE_TYPES
    )
    counts = summarize(
        _explode_attributes(lines),
        ["table_name", "attribute"],
        _COUNT_RECORDS,
        "count(*) AS n_present",
        "avg(position) AS mean_position",
        *match_counts,
    )
    when_clauses = " ".join(
        f"WHEN n_{dtype} >= n_present * {min_share}BD THEN ('{dtype}' AS type, n_{dtype} AS n_fits)"
        for dtype in _CANDIDATE_TYPES
    )
    inferred_type = (
        f"CASE {when_clauses} ELSE ('{STRING}' AS type, n_present AS n_fits) END"
    )
    report = counts.selectExpr("*", f"{inferred_type} AS chosen").selectExpr(
        "table_name",
        "attribute",
        "chosen.type AS field_type",
        f"if(n_present = {_TABLE_RECORD_COUNT}, '{REQUIRED}', '{NULLABLE}') AS field_mode",
        "n_present",
        "n_present - chosen.n_fits AS n_misfits",
        "mean_position",
    )
    return report.where("attribute IS NOT NULL")


def write_schema_files(fields: DataFrame, folder: Location) -> None:
    """Write ``infer_fields`` output as one loader-compatible ``<Table>.json`` file per table."""
    rows = fields.orderBy("mean_position", "attribute").limit(MAX_COLUMNS + 1).collect()
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"the dump has over {MAX_COLUMNS} attribute names, too many to be columns"
        )
    for table in {row.table_name for row in rows}:
        table_rows = (row for row in rows if row.table_name == table)
        inferred = tuple(
            Field(row.attribute, row.field_type, row.field_mode) for row in table_rows
        )
        (folder / f"{table}.json").write_bytes(
            TableSchema(table, inferred).to_json().encode()
        )


def estimate_attribute_cardinality(lines: DataFrame) -> DataFrame:
    """Return the record count and approximate distinct count for each observed attribute."""
    # Hash the values first, because the HLL sketch ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64(value), {HLL_PRECISION})"
    return summarize(
        explode_attributes(parse_lines(lines), "table_name"),
        ["table_name", "name AS attribute"],
        "count(*) AS n_present",
        f"least(hll_sketch_estimate({sketch}), count(*)) AS approx_distinct",
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).where("attrs IS NOT NULL")


def _explode_attributes(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode records to one row per attribute, or one null row if a record has no attributes."""
    exploded = _parse_records(lines).selectExpr(
        "table_name",
        *passthrough_cols,
        "posexplode_outer(attrs) AS (place, attribute, value)",
    )
    return exploded.selectExpr("* EXCEPT (place)", "coalesce(place, 0) AS position")
