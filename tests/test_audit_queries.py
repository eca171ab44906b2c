"""Test the audit queries against a line-by-line Python reference implementation."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from math import ceil, floor

import pytest

from rowhouse.analytics.queries import post_type_summary
from rowhouse.audits import queries as audits
from rowhouse.audits.dataset import find_id_gaps
from rowhouse.lookups import LOOKUPS
from rowhouse.schemas import (
    BOOLEAN,
    DATETIME,
    DUMP_SCHEMAS,
    INTEGER,
    POSTS,
    STRING,
    USERS,
)
from rowhouse.sources.data_folder import site_table_name
from tests.support.compare import assert_rows
from tests.support.records import RowLine, dump_file, export_file, stored_rows, typed


def records_by_attribute(site, schema) -> dict[str, list[RowLine]]:
    """Map each attribute name in a table's dump file to the records that contain it."""
    records = defaultdict(list)
    for record in dump_file(site, schema).records:
        for name in record.attrs:
            records[name].append(record)
    return records


def test_post_type_summary_aggregates_valid_records(spark, site):
    by_type = defaultdict(list)
    for post in (record.values for record in dump_file(site, POSTS).clean):
        has_accepted = post["AcceptedAnswerId"] is not None
        metrics = (1, has_accepted, post["Score"] or 0, len(post["Body"] or ""))
        by_type[LOOKUPS["PostType"].get(post["PostTypeId"], "Unknown")].append(metrics)
    expected = [(label, *map(sum, zip(*posts))) for label, posts in by_type.items()]
    assert_rows(post_type_summary(spark, site), expected)


def test_parse_row_attributes_returns_all_attributes(spark, site):
    records = dump_file(site, POSTS).records
    expected = [
        (record.line_id, *pair) for record in records for pair in record.attrs.items()
    ]
    assert_rows(audits.parse_row_attributes(spark, site), expected)


def test_conform_to_schema_keeps_all_records(spark, site):
    expected = [
        (
            record.line_id,
            *record.row,
            record.count("invalid_value"),
            record.count("unknown_field"),
        )
        for record in dump_file(site, USERS).records
    ]
    assert_rows(audits.conform_to_schema(spark, site), expected)


def test_enforce_required_counts_missing_values(spark, site):
    expected = []
    for schema in DUMP_SCHEMAS:
        records = dump_file(site, schema).records
        missing = {
            name: sum(name not in r.attrs for r in records) for name in schema.required
        }
        is_rejected = any(missing.values())
        expected += [
            (schema.name, name, len(records), n, is_rejected)
            for name, n in missing.items()
        ]
    assert_rows(audits.enforce_required(spark, site), expected)


@pytest.mark.parametrize(
    ("query", "read_file", "extension"),
    [
        (audits.load_error_report, dump_file, "xml"),
        (audits.jsonl_error_report, export_file, "jsonl"),
    ],
    ids=["dump", "release"],
)
def test_error_report_lists_all_errors_with_source_lines(
    spark, site, query, read_file, extension
):
    expected = [
        (schema.name, f"{schema.name}.{extension}", *error, line.line)
        for schema in DUMP_SCHEMAS
        for line in read_file(site, schema).rejected
        for error in line.errors
    ]
    report = query(spark, site)
    assert report.columns == [
        "table_name",
        "file_name",
        "reason",
        "message",
        "location",
        "record",
    ]
    assert_rows(report.where("message != ''").drop("message"), expected)


def test_schema_drift_report_covers_declared_and_observed_attributes(spark, site):
    expected = []
    for schema in DUMP_SCHEMAS:
        types, by_attribute = {
            f.name: f.type for f in schema.fields
        }, records_by_attribute(site, schema)
        for name in {*types, *by_attribute}:
            raw_values = [record.attrs[name] for record in by_attribute[name]]
            status = (
                ("declared" if raw_values else "unused")
                if name in types
                else "undeclared"
            )
            n_absent = len(dump_file(site, schema).records) - len(raw_values)
            n_invalid = sum(
                typed(value, types.get(name, STRING)) is None for value in raw_values
            )
            first_line_id = by_attribute[name][0].line_id if raw_values else None
            counts = (len(raw_values), n_absent, raw_values.count(""), n_invalid)
            expected.append((schema.name, name, status, *counts, first_line_id))
    assert_rows(audits.schema_drift_report(spark, site), expected)


def test_schema_inference_selects_first_type_within_tolerance(spark, site):
    expected = []
    for schema in DUMP_SCHEMAS:
        for name, records in records_by_attribute(site, schema).items():
            for data_type in (INTEGER, BOOLEAN, DATETIME, STRING):
                n_invalid = sum(
                    typed(record.attrs[name], data_type) is None for record in records
                )
                if 100 * n_invalid <= 5 * len(records):
                    break
            is_required = len(records) == len(dump_file(site, schema).records)
            mode = "REQUIRED" if is_required else "NULLABLE"
            expected.append(
                (schema.name, name, data_type, mode, len(records), n_invalid)
            )
    assert_rows(audits.infer_dump_schema(spark, site), expected)


def test_approx_cardinality_is_within_five_percent(spark, site):
    raw_values = {
        (schema.name, name): [record.attrs[name] for record in records]
        for schema in DUMP_SCHEMAS
        for name, records in records_by_attribute(site, schema).items()
    }
    report = audits.approx_attribute_cardinality(spark, site).collect()
    assert_rows(
        (row[:3] for row in report),
        ((*key, len(raw_values[key])) for key in raw_values),
    )
    for row in report:
        assert row.approx_distinct == pytest.approx(
            len(set(raw_values[row[:2]])), rel=0.05, abs=2
        )


def test_approx_size_quantiles_are_within_rank_tolerance(spark, site):
    sizes = {
        f"{schema.name}.xml": sorted(len(line.line.encode()) for line in lines)
        for schema in DUMP_SCHEMAS
        if (lines := dump_file(site, schema).row_lines)
    }
    report = audits.approx_record_size_quantiles(spark, site).collect()
    assert {row.file_name for row in report} == set(sizes)
    for name, n, *quantiles, max_size in report:
        assert (n, max_size) == (len(sizes[name]), sizes[name][-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = ceil((probability - 0.002) * n - 1)
            max_rank = floor((probability + 0.002) * n + 1)
            assert size in sizes[name][max(min_rank - 1, 0) : max_rank]


def test_duplicate_id_report_counts_distinct_typed_rows(spark, site):
    expected = []
    for schema in DUMP_SCHEMAS:
        by_id = defaultdict(list)
        for record in dump_file(site, schema).clean:
            by_id[record.row[0]].append(record)
        expected += [
            (schema.name, key, len(records), len({record.row for record in records}))
            + (records[0].line_id, records[-1].line_id)
            for key, records in by_id.items()
            if len(records) > 1
        ]
    assert_rows(audits.duplicate_id_report(spark, site), expected)


def test_dump_diff_lists_all_changed_columns(spark, site):
    expected = []
    for schema in DUMP_SCHEMAS:
        old = {row[0]: row for row in stored_rows(site, site_table_name(schema))}
        new = dump_file(site, schema).latest
        expected += [
            (schema.name, key, "added", None) for key in new.keys() - old.keys()
        ]
        expected += [
            (schema.name, key, "missing", None) for key in old.keys() - new.keys()
        ]
        for key in old.keys() & new.keys():
            if changed_columns := [
                name for name, a, b in zip(schema.names, old[key], new[key]) if a != b
            ]:
                expected.append(
                    (schema.name, key, "changed", ",".join(changed_columns))
                )
    assert_rows(audits.dump_diff(spark, site), expected)


def test_find_id_gaps_handles_full_bigint_range(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    ids_df = spark.createDataFrame(
        zip([min_id, min_id + 2, -1, 0, max_id - 2, max_id]), "id bigint"
    )
    gaps = [
        (min_id + 1, min_id + 1),
        (min_id + 3, -2),
        (1, max_id - 3),
        (max_id - 1, max_id - 1),
    ]
    assert_rows(
        find_id_gaps({"t": ids_df}),
        (("t", start, end, end - start + 1) for start, end in gaps),
    )


def test_column_profile_computes_exact_stats_for_all_columns(spark, site):
    def to_metric(value: object) -> int:
        if isinstance(value, datetime):
            return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        return len(value) if isinstance(value, str) else int(value)

    expected = []
    for schema in DUMP_SCHEMAS:
        table = site_table_name(schema)
        for index, name in enumerate(schema.in_snake_case().names):
            values = [row[index] for row in stored_rows(site, table)]
            metrics = sorted(map(to_metric, set(values) - {None}))
            counts = (len(values), values.count(None), values.count(""), len(metrics))
            min_max = (metrics[0], metrics[-1]) if metrics else (None, None)
            expected.append((table, name, *counts, *min_max))
    assert_rows(audits.column_profile(spark, site), expected)
