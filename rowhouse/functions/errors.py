"""Validation errors for rejected lines, as arrays of ``(reason, message, location)`` structs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from rowhouse.functions.sql import typed_literal, quote
from rowhouse.functions.values import by_declared_type, is_valid
from rowhouse.schemas import TableSchema

MALFORMED_RECORD = "malformed_record"
MISSING_REQUIRED = "missing_required"
INVALID_VALUE = "invalid_value"
UNKNOWN_FIELD = "unknown_field"

ERRORS_TYPE = "array<struct<reason: string, message: string, location: string>>"


def malformed_errors() -> str:
    """Return the error array for an unparseable line: a single error with a null location."""
    message = quote("the line is not exactly one well-formed record")
    return f"array({_error_struct(MALFORMED_RECORD, 'string(NULL)', message)})"


def record_errors(attrs: str, table_name: str, schemas: Sequence[TableSchema]) -> str:
    """Return all schema validation errors for an attribute map. A null map means a malformed line.

    Rules are looked up by table name, so a single scan can validate lines from multiple tables.
    """
    by_type = partial(by_declared_type, table_name, "name", schemas)
    required_by_table = typed_literal(
        {s.name: s.required for s in schemas}, "map<string,array<string>>"
    )
    missing_fields = (
        f"filter({required_by_table}[{table_name}], name -> {attrs}[name] IS NULL)"
    )
    matches_type = by_type(partial(is_valid, "text"))
    invalid_fields = (
        f"map_keys(map_filter({attrs}, (name, text) -> {matches_type} IS NOT TRUE))"
    )

    def build_error(reason: str, detail: str) -> str:
        return _error_struct(reason, "name", f"concat(name, ' is {detail}')")

    missing_error = build_error(MISSING_REQUIRED, "required but absent")
    unknown_error = build_error(UNKNOWN_FIELD, "not declared")
    type_error = by_type(
        lambda field_type: build_error(INVALID_VALUE, f"not a valid {field_type}")
    )
    return f"""if({attrs} IS NULL, {malformed_errors()}, concat(
        transform({missing_fields}, name -> {missing_error}),
        transform({invalid_fields}, name -> coalesce({type_error}, {unknown_error}))))"""


def _error_struct(reason: str, location: str, message: str) -> str:
    return f"named_struct('reason', '{reason}', 'message', {message}, 'location', {location})"
