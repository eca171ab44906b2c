"""Parse a JSON Lines record into a map of strings, accepting strict JSON only."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowhouse.functions.sql import (
    typed_literal,
    identifier,
    is_one_of,
    let,
    quote,
    struct_of,
)

_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxStringLen', '{2**31 - 1}')"""

_BLANK_PATTERN = quote(r"\A[ \t]*+\z")

# String columns cannot store lone surrogates, so surrogate escapes must be paired.
_PAIRED_SURROGATES_PATTERN = quote(
    r"(?i)\A(?:[^\\]+|\\(?!ud[89a-f]).|\\ud[89ab]\p{XDigit}{2}\\ud[c-f])*+\z"
)

# Matches the next number outside a string (group 2) and the text before it (group 1).
_NEXT_NUMBER_PATTERN = quote(
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)
_NUMBER_PREFILTER_PATTERN = quote(r'"\s*:\s*[-0-9\[{]')

# A valid JSON string without surrogate escapes. Java matches listed characters faster than a range.
_CONTROL_CHARS = "".join(f"\\x{code:02X}" for code in range(0x20))
_UNESCAPED = rf'[^"\\{_CONTROL_CHARS}]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u(?![dD])\p{XDigit}{4})'
_PLAIN_STRING = f'"(?>{_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+)"'

_MEMBERS_FIELD = "members"


def is_blank(line: str) -> str:
    """Check whether the line is empty or contains only spaces and tabs."""
    return f"({line} RLIKE {_BLANK_PATTERN})"


def is_row_line(line: str) -> str:
    return f"(startswith({line}, '{{') OR NOT {is_blank(line)})"


def attributes(line: str) -> Column:
    """Parse a JSON object into a map of strings, or return null if the line is malformed.

    The line must be exactly one JSON object with no duplicate keys. Null members are dropped,
    and other non-string values are serialized as compact JSON. Numbers are preserved verbatim,
    so ``1.50`` and ``1e400`` are parsed losslessly.
    """
    return _parse_strict_json(
        line, f"map_filter({_MEMBERS_FIELD}, (key, text) -> text IS NOT NULL)"
    )


def cells(line: str, names: Sequence[str]) -> Column:
    """Parse like ``attributes`` into a struct of ``texts`` for ``names`` and an ``others`` map."""
    declared_values = f"transform({typed_literal(list(names), 'array<string>')}, name -> {_MEMBERS_FIELD}[name])"
    is_extra = f"text IS NOT NULL AND NOT {is_one_of('key', names)}"
    extra_attrs = f"map_filter({_MEMBERS_FIELD}, (key, text) -> {is_extra})"
    strict_cells = _parse_strict_json(
        line, struct_of({"texts": declared_values, "others": extra_attrs})
    )
    safe_names = {
        name.lower() for name in names if re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
    }
    if not names or len(safe_names) < len(names):
        return strict_cells
    return F.when(
        _matches_export_format(line, names), _parse_export_cells(line, names)
    ).otherwise(strict_cells)


def parse_exported_attributes(line: str) -> str:
    """Parse a JSON object written by this library into a map. No validation is needed."""
    return f"from_json({line}, 'map<string,string>', {_STRICT_JSON_OPTIONS})"


def _matches_export_format(line: str, names: Sequence[str]) -> Column:
    """Check whether the line is in export format: a compact object of strings in schema order.

    Matching lines are well-formed, so they can skip the expensive checks in ``_parse_strict_json``.
    """
    members_pattern = "".join(
        rf'(?:"{name}":{_PLAIN_STRING}(?:,(?=")|(?=\}})))?+' for name in names
    )
    pattern = quote(rf"\A\{{{members_pattern}\}}\z")
    return F.expr(f"{line} RLIKE {pattern} AND is_valid_utf8({line})")


def _parse_export_cells(line: str, names: Sequence[str]) -> Column:
    schema_ddl = ", ".join(f"{identifier(name)} string" for name in names)
    values = (
        f"array({', '.join(f'{_MEMBERS_FIELD}.{identifier(name)}' for name in names)})"
    )
    values = let(
        _MEMBERS_FIELD,
        f"from_json({line}, {quote(schema_ddl)}, {_STRICT_JSON_OPTIONS})",
        values,
    )
    return F.expr(
        struct_of({"texts": values, "others": "CAST(map() AS map<string,string>)"})
    )


def _parse_strict_json(line: str, result_expr: str) -> Column:
    """Evaluate ``result_expr`` on the parsed members, or return null if the line is malformed.

    ``from_json`` ignores content after the first value. To detect it, the line is wrapped in an
    array with a sentinel holding its hash, and is accepted only if the sentinel is the second and
    last element. ``from_json`` also reformats numbers, so they are passed through as strings
    tagged with the same hash.
    """
    sentinel = f"concat('#', xxhash64({line}), '#')"
    tagged_line = f"""regexp_replace({line}, {_NEXT_NUMBER_PATTERN}, concat('$1"', seal, '$2', seal, '"'))"""
    prepared_line = (
        f"if({line} RLIKE {_NUMBER_PREFILTER_PATTERN}, {tagged_line}, {line})"
    )
    json_array = f"""concat('[', {prepared_line}, ',{{"seal":"', seal, '"}}]')"""
    objects = (
        f"from_json({json_array}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    )
    untagged_text = (
        """replace(replace(replace(text, '"' || seal), seal || '"'), seal)"""
    )
    restore_numbers = f"(key, text) -> if(contains(text, seal), {untagged_text}, text)"
    result_expr = let(
        _MEMBERS_FIELD, f"transform_values(objects[0], {restore_numbers})", result_expr
    )
    validated = f"""
        CASE WHEN size(objects) = 2 AND get(objects, 1)['seal'] = seal THEN
            CASE WHEN size(array_distinct(map_keys(objects[0]))) = size(objects[0])
            THEN {result_expr} END
        END"""
    parsed = let("seal", sentinel, let("objects", objects, validated))
    may_have_surrogates = rf"(contains({line}, r'\ud') OR contains({line}, r'\uD'))"
    is_valid_unicode = f"is_valid_utf8({line}) AND (NOT {may_have_surrogates} OR {line} RLIKE {_PAIRED_SURROGATES_PATTERN})"
    return F.expr(f"CASE WHEN {is_valid_unicode} THEN {parsed} END")
