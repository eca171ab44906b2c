"""Fuzz-test line validation against Python's standard library parsers.

The input lines are synthetic and randomly corrupted.
"""

from __future__ import annotations

import json
import random

import pytest

from rowhouse.operators.formats import JSONL, XML
from rowhouse.operators.records import (
    validate_lines,
    errors_expr,
    raw_json_expr,
    find_rejected_lines,
)
from rowhouse.schemas import BADGES
from tests.support.compare import assert_rows
from tests.support.odd_site import xml_line
from tests.support.records import RowLine, is_xml_row, parse_json, parse_xml

N_LINES = 10_000

RECORD = {
    "Id": "922337203685477580",
    "UserId": "-1",
    "Name": 'a "b" <\n& \\ 😀',
    "Date": "2020-02-28T23:59:50.123",
    "TagBased": "True",
}
COMPACT_JSON = json.dumps(RECORD, separators=(",", ":"), ensure_ascii=False)
FUZZ_TOKENS = [
    *"\"'<>&;#/\\=,:{}[] \t\f\x00\x7f+-.0139Tux",
    "é",
    "null",
    ' Id="1"',
    ',"Id":1',
    "",
]

FORMATS = {
    "xml": (XML, xml_line(RECORD), is_xml_row, parse_xml),
    "jsonl": (JSONL, json.dumps(RECORD), lambda line: line.strip(" \t"), parse_json),
    "compact": (JSONL, COMPACT_JSON, lambda line: line.strip(" \t"), parse_json),
}


def damaged(line: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 2)):
        start = rng.randint(0, len(line))
        line = (
            line[:start]
            + rng.choice(FUZZ_TOKENS)
            + line[start + rng.choice([0, 0, 1, 1, 6]) :]
        )
    return line


@pytest.mark.parametrize("name", FORMATS)
def test_corrupted_line_validation_matches_reference_parser(spark, name):
    record_format, valid_line, is_row_line, parse = FORMATS[name]
    rng = random.Random(0)
    fuzzed_lines = [damaged(valid_line, rng) for _ in range(N_LINES)]
    expected = {
        n: RowLine(n, s, parse(s), BADGES)
        for n, s in enumerate(fuzzed_lines)
        if is_row_line(s)
    }
    expected_errors = [
        (n, *error) for n, line in expected.items() for error in line.errors
    ]
    lines_df = spark.createDataFrame(enumerate(fuzzed_lines), "n bigint, line string")

    validated_df = validate_lines(lines_df, BADGES, record_format).selectExpr(
        "n",
        "is_clean",
        "typed",
        f"{raw_json_expr(BADGES)} AS json",
        f"{errors_expr(BADGES)} AS errors",
    )
    rows = validated_df.collect()
    assert sorted(row.n for row in rows) == list(expected)
    for row in rows:
        line = expected[row.n]
        assert json.loads(row.json or "null") == line.attrs, line.line
        assert {(error.reason, error.location) for error in row.errors or []} == set(
            line.errors
        )
        assert row.is_clean == (not line.errors)
        assert line.attrs is None or row.typed == line.row

    rejected_df = find_rejected_lines(
        lines_df.selectExpr("*", "'Badges' table_name"), [BADGES], record_format
    )
    assert_rows(
        rejected_df.selectExpr("n", "inline(errors)").drop("message"), expected_errors
    )
