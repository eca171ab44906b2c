"""Convert between raw attribute strings and their declared types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from rowhouse.functions.sql import identifier, is_one_of, quote, struct_of
from rowhouse.schemas import (
    BOOLEAN,
    DATETIME,
    INTEGER,
    SPARK_TYPES,
    STRING,
    TableSchema,
)

# Accepted formats. Spark's casts are more lenient: they accept a bare year and drop time zones.
_VALUE_PATTERNS = {
    INTEGER: quote(r"\A *[+-]?\d+ *\z"),
    BOOLEAN: quote(r"\A *(?i:true|t|yes|y|1|false|f|no|n|0) *\z"),
    DATETIME: quote(
        r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
    ),
}

_EXPORT_TIMESTAMP_FORMAT = quote("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def try_cast_value(text: str, field_type: str) -> str:
    """Cast ``text`` to ``field_type`` without rounding or repairing it. Return null if invalid."""
    if field_type == STRING:
        return text
    value = f"try_cast({text} AS {SPARK_TYPES[field_type]})"
    return f"if({text} RLIKE {_VALUE_PATTERNS[field_type]}, {value}, NULL)"


def is_valid(text: str, field_type: str) -> str:
    """Check whether ``text`` is a valid ``field_type``. A cheap pre-check rejects most bad input."""
    if field_type == STRING:
        return f"({text} IS NOT NULL)"
    prechecks = {
        INTEGER: f"{text} < 'A'",
        BOOLEAN: f"octet_length(trim({text})) <= 5",
        DATETIME: f"octet_length({text}) BETWEEN 10 AND 26",
    }
    return f"(({prechecks[field_type]}) AND {try_cast_value(text, field_type)} IS NOT NULL)"


def by_declared_type(
    table: str, name: str, schemas: Sequence[TableSchema], value: Callable[[str], str]
) -> str:
    """Return ``value`` applied to the type of field ``name`` in ``table``, or null if undeclared."""
    paths_by_type = defaultdict(list)
    for schema in schemas:
        for field in schema.fields:
            paths_by_type[field.type].append(f"{schema.name}/{field.name}")
    path = f"concat({table}, '/', {name})"
    cases = (
        f"WHEN {is_one_of(path, paths_by_type[field_type])} THEN {value(field_type)}"
        for field_type in paths_by_type
    )
    return f"CASE {' '.join(cases)} END"


def record_json(record: str) -> str:
    """Serialize a map or struct as a JSON object in the release format, omitting missing values."""
    options = f"map('timestampNTZFormat', {_EXPORT_TIMESTAMP_FORMAT}, 'ignoreNullFields', 'true')"
    return f"to_json({record}, {options})"


def row_to_json(schema: TableSchema) -> str:
    """Serialize a typed row as a JSON object of strings that round-trips to the same row."""
    field_exprs = {
        field.name: column if field.type == DATETIME else f"string({column})"
        for field, column in zip(schema.fields, map(identifier, schema.columns))
    }
    return record_json(struct_of(field_exprs))
