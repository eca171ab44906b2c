"""Line-by-line reference parsers for dump and release files, built on the standard library."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from xml.parsers import expat

import pyarrow.parquet as pq

from rowhouse.schemas import BOOLEAN, INTEGER, STRING, TableSchema
from rowhouse.sources.data_folder import site_table_name

_BOOLEANS = dict.fromkeys(["true", "t", "yes", "y", "1"], True)
_BOOLEANS |= dict.fromkeys(["false", "f", "no", "n", "0"], False)
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?", re.ASCII
)


def is_xml_row(line: str) -> bool:
    return line.lstrip(" \t\v\f").startswith("<row")


def parse_xml(line: str) -> dict[str, str] | None:
    events = []
    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = lambda name, attributes: events.append(
        (name, attributes)
    )
    for handler in (
        "CharacterData",
        "Comment",
        "ProcessingInstruction",
        "StartCdataSection",
    ):
        setattr(parser, f"{handler}Handler", lambda *content: events.append(content))
    try:
        parser.Parse(line.encode(), True)
    except expat.ExpatError:
        return None
    return events[0][1] if len(events) == 1 and events[0][0] == "row" else None


def parse_json(line: str) -> dict[str, str] | None:
    def reject_constant(text: str) -> None:
        raise ValueError(text)

    def serialize(value: object) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(f"{serialize(k)}:{serialize(v)}" for k, v in value.items())
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(serialize, value)) + "]"
        return (
            value.decode()
            if isinstance(value, bytes)
            else json.dumps(value, ensure_ascii=False)
        )

    def to_string(value: object) -> str:
        return (value if isinstance(value, str) else serialize(value)).encode().decode()

    try:
        # Parse numbers as raw bytes to preserve their original formatting.
        parsed = json.loads(
            line,
            parse_constant=reject_constant,
            parse_float=str.encode,
            parse_int=str.encode,
        )
        if not isinstance(parsed, dict):
            return None
        if len(json.loads(line, object_pairs_hook=list)) > len(parsed):
            return None
        return {
            key: to_string(value) for key, value in parsed.items() if value is not None
        }
    except ValueError:
        return None


def typed(text: str | None, field_type: str) -> object:
    """Cast ``text`` to ``field_type``, returning None if it is missing or invalid."""
    if text is None or field_type == STRING:
        return text
    if field_type == INTEGER:
        is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", text)
        return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None
    if field_type == BOOLEAN:
        return _BOOLEANS.get(text.strip(" ").lower())
    try:
        return (
            datetime.fromisoformat(text) if _TIMESTAMP_PATTERN.fullmatch(text) else None
        )
    except ValueError:
        return None


@dataclass(frozen=True)
class RowLine:
    line_id: int
    line: str
    attrs: dict[str, str] | None
    schema: TableSchema

    @property
    def values(self) -> dict[str, object]:
        return {
            f.name: typed(self.attrs.get(f.name), f.type) for f in self.schema.fields
        }

    @property
    def row(self) -> tuple:
        return tuple(self.values.values())

    @property
    def errors(self) -> list[tuple[str, str | None]]:
        if self.attrs is None:
            return [("malformed_record", None)]
        values = self.values
        errors = [
            ("missing_required", n) for n in self.schema.required if n not in self.attrs
        ]
        errors += [("unknown_field", name) for name in self.attrs if name not in values]
        errors += [
            ("invalid_value", name)
            for name in self.attrs
            if values.get(name, 0) is None
        ]
        return errors

    def count(self, reason: str) -> int:
        return sum(error == reason for error, _ in self.errors)


@dataclass(frozen=True)
class ParsedFile:
    """A file's row lines, grouped by load outcome: all, well-formed, valid and rejected."""

    row_lines: list[RowLine]
    records: list[RowLine]
    clean: list[RowLine]
    rejected: list[RowLine]

    @property
    def rows(self) -> list[tuple]:
        return [record.row for record in self.clean]

    @property
    def latest(self) -> dict[int, tuple]:
        return {row[0]: row for row in self.rows}

    @property
    def n_values(self) -> int:
        return sum(value is not None for row in self.rows for value in row)


@cache
def stored_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def site_rows(data_dir: str, schema: TableSchema) -> list[dict]:
    return [
        dict(zip(schema.names, row))
        for row in stored_rows(data_dir, site_table_name(schema))
    ]


@cache
def dump_file(data_dir: str, schema: TableSchema) -> ParsedFile:
    lines = read_file_lines(data_dir, "dump_lines", f"{schema.name}.xml")
    return _classify_row_lines(
        [RowLine(n, s, parse_xml(s), schema) for n, s in lines if is_xml_row(s)]
    )


@cache
def export_file(data_dir: str, schema: TableSchema) -> ParsedFile:
    lines = read_file_lines(data_dir, "export_lines", f"{schema.name}.jsonl")
    return _classify_row_lines(
        [RowLine(n, s, parse_json(s), schema) for n, s in lines if s.strip(" \t")]
    )


def read_file_lines(data_dir: str, table: str, file_name: str) -> list[tuple[int, str]]:
    return sorted(
        (n, line) for n, name, line in stored_rows(data_dir, table) if name == file_name
    )


def _classify_row_lines(row_lines: list[RowLine]) -> ParsedFile:
    return ParsedFile(
        row_lines,
        [line for line in row_lines if line.attrs is not None],
        [line for line in row_lines if not line.errors],
        [line for line in row_lines if line.errors],
    )
