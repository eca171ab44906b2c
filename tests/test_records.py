"""Test record parsing, type casting and schemas. All malformed input is synthetic."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowhouse.functions.sql import quote
from rowhouse.functions.values import is_valid, try_cast_value
from rowhouse.functions.xml_rows import parse_batch
from rowhouse.operators.formats import JSONL, XML
from rowhouse.operators.records import (
    validate_lines,
    parse_clean_rows,
    parse_lines,
    find_rejected_lines,
)
from rowhouse.schemas import (
    BOOLEAN,
    DATETIME,
    DUMP_SCHEMAS,
    INTEGER,
    STRING,
    TAGS,
    Field,
    TableSchema,
    snake_case,
)
from tests.support.compare import assert_rows
from tests.support.records import parse_xml

XML_LINES = {
    '<row T="a &lt;b&gt; &amp;lt;" />': {"T": "a <b> &lt;"},
    '<row T="x&#xD;&#xA;y&#10;&#x1F600;" />': {"T": "x\r\ny\n😀"},
    '<row T="  p  " U="a&#xA;" V="" Id="007"/>': {
        "T": "  p  ",
        "U": "a\n",
        "V": "",
        "Id": "007",
    },
    '\t<row T="a\tb&#x9;" />': {"T": "a b\t"},
    "<row T = 'a\"b>' ></row> ": {"T": 'a"b>'},
    "<row T=\"x='1' U=\" />": {"T": "x='1' U="},
    '<row xmlns="a" b:c="d" é="e" />': {"xmlns": "a", "b:c": "d", "é": "e"},
    "<row />": {},
    '<row T="&nbsp;" />': None,
    '<row T="&#x1;" />': None,
    '<row T="&#xD800;" />': None,
    '<row T="\ufffe" />': None,
    '<row T="a<b" />': None,
    '<row T="a & b" />': None,
    '<row T="1" U="2" T="1" />': None,
    '<row T="1"U="2" />': None,
    '<row T="1"': None,
    '<row T="1" /><row T="2" />': None,
    '<row T="1" /></posts>': None,
    '<row T="1" /><!-- note -->': None,
    '<row T="1"><child/></row>': None,
    '<row T="1">text</row>': None,
    '<rowset T="1" />': None,
}

JSON_LINES = {
    ' {"a": "007", "b": 7, "c": true, "d": null}\t': {
        "a": "007",
        "b": "7",
        "c": "true",
    },
    r'{"a": "\ud83d\ude00\n\\ud83d &lt;"}': {"a": "😀\n\\ud83d &lt;"},
    '{"a": {"b":[1,null]}, "A": ""}': {"a": '{"b":[1,null]}', "A": ""},
    "{}": {},
    '{"a": 1, "a": null}': None,
    '{"a": 1} x': None,
    '{"a": 1},{"seal": "1"}]': None,
    '{"a": 1,}': None,
    '{"a": 01}': None,
    '{"a": NaN}': None,
    "{'a': 1}": None,
    '{"a": "tab\there"}': None,
    r'{"a": "\ud83d"}': None,
    '[{"a": 1}]': None,
    "null": None,
    "7": None,
}

CAST_CASES = {
    INTEGER: {"007": 7, " +7 ": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1}
    | dict.fromkeys(
        ["", " ", "1.5", "1.", "1e3", "9223372036854775808", "\t7", "7\n", "٣", "7L"]
    ),
    BOOLEAN: {"True": True, " yES ": True, "1": True, "f": False, "N": False}
    | dict.fromkeys(["", "on", "01", "\ttrue"]),
    DATETIME: {
        "2020-02-29": datetime(2020, 2, 29),
        "2021-03-14T02:30:00.000": datetime(2021, 3, 14, 2, 30),
        "1500-01-01 23:59:59.123456": datetime(1500, 1, 1, 23, 59, 59, 123456),
    }
    | dict.fromkeys(
        ["", "2008", "2021-02-30", "2021-1-1", " 2020-02-29", "2008-07-31T21:42"]
    )
    | dict.fromkeys(
        ["2008-07-31T21:42:52+02:00", "2008-07-31T23:59:60", "2008-07-31T24:00:00"]
    ),
}

FRAGMENTS = [
    *"<>&;\"'= \t\x01é😀",
    "&lt;",
    "&amp;",
    "&apos;",
    "&quot;",
    "&#xA;",
    "&#65;",
    "amp;",
]
ATTRIBUTES = st.builds(
    ' {}="{}"'.format,
    st.sampled_from(["Id", "id", "Text", "a_1", "x-y"]),
    st.lists(st.sampled_from(FRAGMENTS), max_size=4).map("".join),
)
ELEMENTS = st.lists(ATTRIBUTES, max_size=3).map(
    lambda attrs: f"  <row{''.join(attrs)} />"
)


def parsed(spark, lines, record_format) -> dict:
    parsed_df = parse_lines(
        spark.createDataFrame(zip(lines), "line string"), record_format
    )
    return dict(parsed_df.collect())


def test_parses_xml_lines(spark):
    ignored = ['<?xml version="1.0"?>', "", '<ROW Id="1" />', '<!-- --><row Id="1" />']
    assert parsed(spark, [*XML_LINES, *ignored], XML) == XML_LINES


def test_parses_json_lines(spark):
    assert parsed(spark, [*JSON_LINES, "", " \t"], JSONL) == JSON_LINES


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(ELEMENTS, max_size=8))
def test_parse_batch_matches_reference_xml_parser(lines):
    maps = parse_batch(pa.array(["dropped", *lines], pa.large_string())[1:])
    assert maps.to_pylist(maps_as_pydicts="strict") == [
        parse_xml(line) for line in lines
    ]


@pytest.mark.parametrize("field_type", CAST_CASES)
def test_cast_does_not_round_or_coerce_invalid_values(spark, field_type):
    input_df = spark.createDataFrame(zip(CAST_CASES[field_type]), "text string")
    result_df = input_df.selectExpr(
        "text", try_cast_value("text", field_type), is_valid("text", field_type)
    )
    assert_rows(
        result_df,
        ((t, value, value is not None) for t, value in CAST_CASES[field_type].items()),
    )


@pytest.mark.parametrize(
    ("record_format", "template"),
    [(XML, b'  <row Id="1" TagName="%s" />'), (JSONL, b'{"Id":"1","TagName":"%s"}')],
    ids=["xml", "jsonl"],
)
def test_rejects_invalid_utf8_as_malformed(spark, record_format, template):
    invalid_rows = [
        (template % text,) for text in (b"\xff", b"\xc3", b"\xed\xa0\x80", b"\xc0\x80")
    ]
    lines = spark.createDataFrame(invalid_rows, "raw binary").selectExpr(
        "'Tags' AS table_name", "string(raw) AS line"
    )
    reasons = find_rejected_lines(lines, [TAGS], record_format).selectExpr(
        "explode(errors.reason)"
    )
    assert_rows(reasons, [("malformed_record",)] * len(invalid_rows))


def test_long_text_is_not_truncated(spark):
    line = f'<row Id="1" TagName="{"&lt;é&#xA;" * 400_000}" />'
    lines = spark.createDataFrame([(line,), (line.replace('"', "'"),)], "line string")
    assert_rows(
        parse_clean_rows(lines, TAGS).select("TagName"), [("<é\n" * 400_000,)] * 2
    )


def test_schema_supports_colliding_and_dotted_field_names(spark):
    fields = map(
        Field, ["Id", "id", "line", "a.b"], [INTEGER, INTEGER, STRING, BOOLEAN]
    )
    lines = spark.createDataFrame(
        [('<row a.b="y" id="2" Id="1" line="x" />',)], "line string"
    )
    parsed_df = parse_clean_rows(lines, TableSchema("Odd", tuple(fields)))
    assert parsed_df.first().asDict() == {"Id": 1, "id_": 2, "line": "x", "a.b": True}


def test_downstream_filters_do_not_reparse_lines(spark):
    validated_df = validate_lines(spark.createDataFrame([("",)], "line string"), TAGS)
    filtered_df = validated_df.where("is_clean AND typed.Id > 1").select("typed.*")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_quote_escapes_sql_string_literals(spark):
    texts = ["it's", "\\", "\\'", "\\%", "${spark.master}", "\\${a}", "a\nb", "\\u0041"]
    assert list(spark.range(1).selectExpr(*map(quote, texts)).first()) == texts


def test_schemas_round_trip_through_json():
    assert [TableSchema.from_json(s.name, s.to_json()) for s in DUMP_SCHEMAS] == list(
        DUMP_SCHEMAS
    )


def test_snake_case_does_not_split_acronyms():
    assert snake_case("PostTypeId") == "post_type_id"
    assert snake_case("RevisionGUID") == "revision_guid"


@pytest.mark.parametrize(
    "text",
    [
        "[]",
        '[{"name": "A", "type": "FLOAT"}]',
        '[{"name": "A", "type": "STRING", "mode": "REPEATED"}]',
        '[{"name": "A", "type": "STRING"}, {"name": "A", "type": "INTEGER"}]',
    ],
)
def test_rejects_invalid_schema(text):
    with pytest.raises(ValueError):
        TableSchema.from_json("Table", text)
