"""Regex fast path that lets most dump lines skip full validation.

Nearly every line in a real file has only declared attributes, in schema order and in one format
per type. All other lines fall back to full validation, so the fast path never affects results.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from rowhouse.functions.sql import quote
from rowhouse.functions.xml_rows import ENTITIES
from rowhouse.schemas import BOOLEAN, DATETIME, INTEGER, REQUIRED, STRING, TableSchema

# List the control characters individually: Java matches an enumerated character class with one
# table lookup, but needs a chain of calls for a class with several ranges.
_CONTROL_CHARS = "".join(f"\\x{code:02X}" for code in range(0x20))
_UNESCAPED = f'[^"<&{_CONTROL_CHARS}]*'

# Match only values that are guaranteed to be valid, which excludes 29 February.
_DATE_PATTERN = (
    r"[12]\d\d\d-(?:(?:0[1-9]|1[012])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13456789]|1[012])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_SAFE_VALUE_PATTERNS = {
    INTEGER: r"-?\d{1,18}",
    BOOLEAN: r"[Tt]rue|[Ff]alse",
    DATETIME: _DATE_PATTERN + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}",
    STRING: f"{_UNESCAPED}(?:(?=&)(?:{'|'.join(ENTITIES)}){_UNESCAPED})*+",
}


def passes_fast_validation(
    line: str, table_name: str, schemas: Sequence[TableSchema]
) -> str:
    """Check an XML line against its table schema. Valid lines may fail; invalid ones never pass."""
    cases = " ".join(
        f"WHEN {quote(s.name)} THEN {_matches_standard_layout(line, s)}"
        for s in schemas
    )
    return rf"""(CASE {table_name} {cases} ELSE false END AND is_valid_utf8({line})
        AND NOT contains({line}, '\uFFFE') AND NOT contains({line}, '\uFFFF'))"""


def _matches_standard_layout(line: str, schema: TableSchema) -> str:
    if not all(re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII) for name in schema.names):
        return "false"
    pattern = r"\A *<row"
    for field in schema.fields:
        attr_pattern = f' {field.name}="(?>{_SAFE_VALUE_PATTERNS[field.type]})"'
        pattern += attr_pattern if field.mode == REQUIRED else f"(?:{attr_pattern})?+"
    pattern += r" />\z"
    return f"{line} RLIKE {quote(pattern)}"
