"""Generate a small synthetic site dataset that covers as many edge cases as possible.

It includes nulls in every nullable column, duplicates, ties, dangling and negative IDs, timestamps
in daylight saving time gaps, strings with special characters, and deliberately corrupted lines.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from rowhouse.schemas import (
    BOOLEAN,
    DATETIME,
    DUMP_SCHEMAS,
    INTEGER,
    STRING,
    TableSchema,
)
from rowhouse.sources.data_folder import site_table_name

_ARROW_TYPES = {
    INTEGER: pa.int64(),
    STRING: pa.string(),
    BOOLEAN: pa.bool_(),
    DATETIME: pa.timestamp("us"),
}
_LINES_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
)
_ROW_COUNTS = {
    "Posts": 90,
    "Users": 25,
    "Tags": 12,
    "PostLinks": 70,
    "PostHistory": 400,
    "Votes": 300,
}

_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999500),
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 11, 30, 23, 45),
    datetime(2019, 1, 1),
    datetime(2019, 7, 1),
    datetime(2020, 2, 29, 12, 0, 0, 123456),
]
_TIME_DELTAS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(hours=24),
]
_TAGS = ["c++", "C++", "c#", ".net", "Émile", "émile", "it's", "a b", "\uffee", "😀"]
_TEXT_LINES = [
    "",
    " \t",
    "plain words here",
    "  padded  ",
    "    indented(code, that, is_long, enough)",
    "\ttabbed = 1",
    "```",
    "```python",
    "x='1' \"quoted\" <b>&amp;lt;</b> ]]>",
    "back\\slash $1 \\u0041",
    "lone\rreturn",
    "e\u0301 😀 \u2028 \u0085 \x7f",
    "HTTP://WWW.Example.test./a http://www.www.b.test:80 https://.. http://www.",
    "http://http://nested.test",
    "007",
    "null",
]
_BAD_VALUES = [
    *(
        "",
        " ",
        "1.5",
        "1e3",
        " 7 ",
        "+7",
        "007",
        "-0",
        "٣",
        "\t7",
        "yes",
        " T ",
        "maybe",
    ),
    *("9223372036854775808", "2008", "2021-02-30", "2020-02-29", "2021-03-14 02:30:00"),
    *(
        "2008-07-31T21:42:52+02:00",
        "2008-07-31T21:42:52.1234567",
        "2008-07-31T24:00:00",
    ),
]
_XML_CORRUPTIONS = [
    lambda line: line[: len(line) // 2],
    lambda line: line[len(line) // 2 :],
    lambda line: line + line,
    lambda line: line + "</rows>",
    lambda line: line + "<!-- note -->",
    lambda line: "<!-- note -->" + line,
    lambda line: "\t" + line + " \t",
    lambda line: "\f" + line,
    lambda line: "\ufeff" + line,
    lambda line: line.replace("<row", "<ROW"),
    lambda line: line.replace("<row", "<rows"),
    lambda line: line.replace(" />", "></row>"),
    lambda line: line.replace(" />", "><child/></row>"),
    lambda line: line.replace(" />", ' Id="1" />'),
    lambda line: line.replace(" />", " Note = 'a\"b>\t&#x1F600;&#10;'/>"),
    lambda line: line.replace('" ', '"', 1),
    lambda line: line.replace('" />', '&nbsp;" />'),
    lambda line: line.replace('" />', '&#x1;" />'),
    lambda line: line.replace('" />', '&#55;" />'),
    lambda line: line.replace('" />', '<" />'),
    lambda line: line.replace('" />', '\x01" />'),
    lambda line: "<row />",
    lambda line: " \t",
]
_JSON_CORRUPTIONS = [
    lambda line: line[: len(line) // 2],
    lambda line: line + line,
    lambda line: f"{line},{line}",
    lambda line: f"[{line}]",
    lambda line: f" {line}\t",
    lambda line: line + "]",
    lambda line: line.replace('"', "'"),
    lambda line: line[:-1] + ",}",
    lambda line: line[:-1] + ', "Id": null}',
    lambda line: line[:-1] + ', "Extra": {"a":[1,true]}}',
    lambda line: line[:-1] + ', "Extra": null}',
    lambda line: line[:-1] + ', "Extra": NaN}',
    lambda line: "{}",
    lambda line: "null",
    lambda line: " \t",
]


def write_edge_case_site(output_dir: Path, seed: int = 0) -> str:
    generator = _SiteGenerator(random.Random(seed))
    dump_lines = [("notes.txt", '  <row Id="1" />')]
    export_lines = [("Notes.JSONL", "{}")]
    export_lines += [("other file.jsonl", "\N{BYTE ORDER MARK}{}")] * 2
    for schema in DUMP_SCHEMAS:
        rows = generator.table(schema)
        write_site_table(output_dir, schema, generator.with_copies(rows))
        records = generator.later_records(schema, rows)
        lines = [
            '\ufeff<?xml version="1.0"?>',
            "<table>",
            *map(generator.xml, records),
            "</table>",
        ]
        dump_lines += [(f"{schema.name}.xml", line) for line in lines]
        if schema.name != "Tags":
            export_lines += [
                (f"{schema.name}.jsonl", generator.json(record)) for record in records
            ]
    write_line_table(output_dir, "dump_lines", dump_lines)
    write_line_table(output_dir, "export_lines", export_lines)
    return str(output_dir)


def write_mixed_site(output_dir: Path, sample_dir: str, edge_case_dir: str) -> str:
    """Merge sample data with edge-case rows, preferring the edge-case row when IDs conflict."""
    for name in ("dump_lines", "export_lines", *map(site_table_name, DUMP_SCHEMAS)):
        edge_cases, sample = (
            pq.read_table(f"{data_dir}/{name}.parquet")
            for data_dir in (edge_case_dir, sample_dir)
        )
        sample_only = sample.filter(pc.invert(pc.is_in(sample[0], edge_cases[0]))).cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample_only, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_site(output_dir: Path) -> str:
    for schema in DUMP_SCHEMAS:
        write_site_table(output_dir, schema, [])
    write_line_table(output_dir, "dump_lines", [])
    write_line_table(output_dir, "export_lines", [])
    return str(output_dir)


def write_site_table(output_dir: Path, schema: TableSchema, rows: list[dict]) -> None:
    arrow_schema = pa.schema(
        {field.name: _ARROW_TYPES[field.type] for field in schema.fields}
    )
    table = pa.Table.from_pylist(rows, arrow_schema).rename_columns(
        schema.in_snake_case().names
    )
    pq.write_table(table, output_dir / f"{site_table_name(schema)}.parquet")


def write_line_table(
    output_dir: Path, name: str, lines: Iterable[tuple[str, str]]
) -> None:
    """Write ``(file_name, line)`` pairs in shuffled order, so readers must sort by ``line_id``."""
    rows = [
        dict(zip(_LINES_SCHEMA.names, (3 * index, *line)))
        for index, line in enumerate(lines)
    ]
    random.Random(0).shuffle(rows)
    pq.write_table(
        pa.Table.from_pylist(rows, _LINES_SCHEMA), output_dir / f"{name}.parquet"
    )


def xml_line(attributes: dict[str, object]) -> str:
    entities = {'"': "&quot;", "\n": "&#xA;", "\r": "&#xD;", "\t": "&#x9;"}
    pairs = (
        f' {name}="{escape(str(value), entities)}"'
        for name, value in attributes.items()
    )
    return f"  <row{''.join(pairs)} />"


class _SiteGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng

    def table(self, schema: TableSchema) -> list[dict]:
        n_rows = _ROW_COUNTS.get(schema.name, 150)
        ids = [
            -70,
            -1,
            1,
            *self.rng.sample(range(2, n_rows * 5 // 4), n_rows - 5),
            2**33,
            2**62,
        ]
        return [self.row(schema, row_id) for row_id in ids]

    def row(self, schema: TableSchema, row_id: int) -> dict:
        row = {
            field.name: self.value(field.name, field.type) for field in schema.fields
        }
        null_fields = (
            n
            for n in schema.names
            if n not in schema.required and self.rng.random() < 0.12
        )
        return row | dict.fromkeys(null_fields) | {"Id": row_id}

    def value(self, name: str, field_type: str) -> object:
        choice = self.rng.choice
        randrange = self.rng.randrange
        if field_type == DATETIME:
            return (
                choice(_TIMESTAMPS)
                + choice(_TIME_DELTAS) * randrange(3)
                + choice(_TIME_DELTAS)
            )
        if field_type == BOOLEAN:
            return choice([True, False])
        if name == "Tags":
            return "".join(
                f"<{choice(_TAGS)}>" + choice(["", "", "<>", "<"])
                for _ in range(randrange(5))
            )
        if name == "TagName":
            return choice(_TAGS)
        if field_type == STRING:
            return choice(["\n", "\r\n"]).join(
                choice(_TEXT_LINES) for _ in range(randrange(8))
            )
        if name.endswith("UserId"):
            return choice([1, -1, randrange(35)])
        if name.endswith(("PostId", "ParentId", "AnswerId")):
            return choice([1, 2**33, randrange(-2, 20), randrange(20), randrange(125)])
        if name == "PostHistoryTypeId":
            return choice([2, 5, randrange(1, 10), randrange(1, 10), randrange(52)])
        if name.endswith("TypeId"):
            return choice([1, 1, 2, 2, 3, 3, 8, randrange(18)])
        return randrange(-2, 4)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.rng.choices(rows, k=len(rows) // 5) + [rows[2]] * 5
        return self.rng.sample(rows, len(rows))

    def later_records(
        self, schema: TableSchema, rows: list[dict]
    ) -> list[dict[str, str]]:
        """Return string records after random deletes, updates, inserts, duplication and corruption."""
        updated_rows = [row for row in rows if self.rng.random() < 0.9]
        for row in self.rng.sample(rows, len(rows) // 5):
            new_row = self.row(schema, row["Id"] + 1000)
            name = self.rng.choice(schema.names)
            updated_rows += [new_row, row | {name: new_row[name]}]
        return self.with_copies(
            [self.spoiled(self.texts(row), schema) for row in updated_rows]
        )

    def texts(self, row: dict) -> dict[str, str]:
        return {
            name: (
                f"{value:%Y-%m-%dT%H:%M:%S.%f}"
                if isinstance(value, datetime)
                else str(value)
            )
            for name, value in row.items()
            if value is not None
        }

    def spoiled(self, record: dict[str, str], schema: TableSchema) -> dict[str, str]:
        name = self.rng.choice(schema.names)
        variants = [
            record | {name: self.rng.choice(_BAD_VALUES)},
            record | {name: self.rng.choice(_BAD_VALUES), "Pinned": "true"},
            record | {"Pinned": "no"},
            {key: text for key, text in record.items() if key != name},
            {key.lower() if key == name else key: text for key, text in record.items()},
            dict(reversed(record.items())),
        ]
        return self.rng.choice(variants) if self.rng.random() < 0.3 else record

    def xml(self, record: dict[str, str]) -> str:
        return self.damaged(xml_line(record), _XML_CORRUPTIONS)

    def json(self, record: dict[str, str]) -> str:
        if self.rng.random() < 0.1:
            record = {
                n: int(s) if s.isascii() and s.isdigit() else s
                for n, s in record.items()
            }
        separators = self.rng.choice([(",", ":"), (", ", ": ")])
        line = json.dumps(
            record, ensure_ascii=self.rng.random() < 0.5, separators=separators
        )
        return self.damaged(line, _JSON_CORRUPTIONS)

    def damaged(self, line: str, corruptions: list) -> str:
        return self.rng.choice(corruptions)(line) if self.rng.random() < 0.15 else line
