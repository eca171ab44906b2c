"""Test the load, export and refresh jobs against a line-by-line Python reference implementation."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable

import pytest

from rowhouse.lookups import LOOKUPS
from rowhouse.plain_sql import plain_sql
from rowhouse.plans import queries as jobs
from rowhouse.schemas import (
    BADGES,
    COMMENTS,
    DUMP_SCHEMAS,
    POST_HISTORY,
    POSTS,
    USERS,
    VOTES,
    snake_case,
)
from rowhouse.sinks.dataset import Dataset
from tests.support.compare import assert_rows, run_sql
from tests.support.records import (
    RowLine,
    dump_file,
    export_file,
    is_xml_row,
    read_file_lines,
    parse_xml,
    site_rows,
    stored_rows,
)


def dump_files(site):
    return [(schema.name, dump_file(site, schema)) for schema in DUMP_SCHEMAS]


def loaded(site, table: str) -> dict[int, tuple]:
    return {row[0]: row for row in stored_rows(site, table)}


def group_by_month(
    rows: Iterable[tuple], timestamp_index: int
) -> dict[str, list[tuple]]:
    rows_by_month = defaultdict(list)
    for row in rows:
        timestamp = row[timestamp_index]
        rows_by_month[timestamp.isoformat()[:7] if timestamp else "unknown"].append(row)
    return rows_by_month


def expected_export_rows(site, schema) -> list[tuple]:
    records = dump_file(site, schema).records
    return [
        (*map(record.attrs.get, schema.names), len(record.attrs)) for record in records
    ]


@pytest.mark.parametrize("schema", DUMP_SCHEMAS, ids=lambda schema: schema.name)
def test_ingest_loads_valid_records(spark, site, schema):
    table_df = getattr(jobs, f"ingest_{snake_case(schema.name)}")(spark, site)
    assert table_df.columns == schema.names
    assert_rows(table_df, dump_file(site, schema).rows)


def test_ingest_counts_table_and_export_values_per_attribute(spark, site):
    file = dump_file(site, USERS)
    table_counts = Counter(name for record in file.clean for name in record.attrs)
    export_counts = Counter(name for record in file.records for name in record.attrs)
    expected = [(name, table_counts[name], n) for name, n in export_counts.items()]
    assert_rows(jobs.ingest_table(spark, site), expected)


def test_published_lookup_tables_match_individual_queries(spark, site):
    expected = [
        (lookup, *row)
        for lookup in LOOKUPS
        for row in run_sql(
            site, plain_sql(vars(jobs)[f"lookup_{snake_case(lookup)}"])
        ).fetchall()
    ]
    assert_rows(jobs.publish_lookup_tables(spark, site), expected)


def test_strict_load_fails_only_tables_with_errors(spark, site):
    expected = [(name, "loaded", 0, len(labels)) for name, labels in LOOKUPS.items()]
    for name, file in dump_files(site):
        n_errors = sum(len(line.errors) for line in file.rejected)
        outcome = (
            ("failed", n_errors, 0) if n_errors else ("loaded", 0, len(file.clean))
        )
        expected.append((name, *outcome))
    assert_rows(jobs.ingest_dump(spark, site), expected)


def test_quarantine_load_reconciles_row_counts(spark, site):
    expected = [
        (
            name,
            len(file.row_lines),
            len(file.clean),
            len(file.rejected),
            len(file.records),
        )
        for name, file in dump_files(site)
    ]
    assert_rows(jobs.ingest_dump_quarantine(spark, site), expected)


def test_history_is_partitioned_by_creation_month(spark, site):
    expected = []
    for month, rows in group_by_month(dump_file(site, POST_HISTORY).rows, 4).items():
        columns = dict(zip(POST_HISTORY.names, zip(*rows)))
        ids = columns["Id"]
        n_bytes = len("".join(filter(None, columns["Text"])).encode())
        n_posts = len(set(columns["PostId"]))
        expected.append((month, len(rows), n_posts, min(ids), max(ids), n_bytes))
    assert_rows(jobs.ingest_history_by_month(spark, site), expected)


def test_load_jsonl_table_returns_valid_records(spark, site):
    assert_rows(jobs.load_jsonl_table(spark, site), export_file(site, COMMENTS).rows)


def test_restore_release_loads_available_files(spark, site):
    file_names = {name for _, name, _ in stored_rows(site, "export_lines")}
    expected = []
    for schema in (
        schema for schema in DUMP_SCHEMAS if f"{schema.name}.jsonl" in file_names
    ):
        file = export_file(site, schema)
        counts = map(len, (file.row_lines, file.clean, file.rejected, file.latest))
        expected.append(
            (schema.name, *counts, file.n_values, max(file.latest, default=None))
        )
    assert_rows(jobs.restore_release(spark, site), expected)


def test_replay_recovers_rejected_records_with_required_values(spark, site):
    expected = [
        (*line.row, line.count("unknown_field"), line.count("invalid_value"))
        for line in dump_file(site, COMMENTS).rejected
        if line.attrs
        and all(line.values[name] is not None for name in COMMENTS.required)
    ]
    assert_rows(jobs.replay_quarantine(spark, site), expected)


def test_sharded_jsonl_export_preserves_raw_records(spark, site):
    assert_rows(
        jobs.export_jsonl(spark, site), expected_export_rows(site, POST_HISTORY)
    )


def test_json_array_export_preserves_raw_records(spark, site):
    assert_rows(
        jobs.export_json_array(spark, site), expected_export_rows(site, COMMENTS)
    )


def test_single_file_export_preserves_raw_records(spark, site):
    expected = [("Badges.jsonl", *row) for row in expected_export_rows(site, BADGES)]
    assert_rows(jobs.export_single_file(spark, site), expected)


def test_release_includes_all_records_and_lookups(spark, site):
    records_by_table = {
        name: [r.attrs.values() for r in file.records]
        for name, file in dump_files(site)
    }
    for name, labels in LOOKUPS.items():
        records_by_table[name] = [
            (str(type_id), label) for type_id, label in labels.items()
        ]
    expected = []
    for name, records in records_by_table.items():
        raw_values = [value for record in records for value in record]
        n_bytes = len("".join(raw_values).encode())
        expected.append((f"{name}.jsonl.bz2", len(records), len(raw_values), n_bytes))
    manifest = jobs.build_release(spark, site).collect()
    assert_rows((row[:-1] for row in manifest), expected)
    assert all(row.compressed_bytes > 0 for row in manifest)


def test_compressed_files_decompress_to_original_lines(spark, site):
    lines_by_file = defaultdict(list)
    for _, name, line in stored_rows(site, "export_lines"):
        if name.endswith(".jsonl"):
            lines_by_file[f"{name}.bz2"].append(line.encode())
    expected = [
        (
            name,
            len(lines),
            sum(len(line) + 1 for line in lines),
            sum(map(zlib.crc32, lines)),
        )
        for name, lines in lines_by_file.items()
    ]
    manifest = jobs.compress_jsonl_bz2(spark, site).collect()
    assert_rows((row[:-1] for row in manifest), expected)
    assert all(row.compressed_bytes > 0 for row in manifest)


def test_verify_release_reconciles_exports_with_tables(spark, site):
    expected = []
    for name, file in dump_files(site):
        n_valid = len(file.clean)
        n_records = len(file.records)
        expected.append((name, n_valid, n_records, n_records - n_valid, n_valid, 0))
    assert_rows(jobs.verify_release(spark, site), expected)


def test_upsert_applies_latest_rows_and_keeps_unmatched_rows(spark, site):
    old = loaded(site, "site_posts")
    new = dump_file(site, POSTS).latest

    def get_expected_action(key: int) -> str:
        if key in old and key in new:
            return "unchanged" if old[key] == new[key] else "updated"
        return "inserted" if key in new else "kept"

    expected = [(*row, get_expected_action(key)) for key, row in (old | new).items()]
    assert_rows(jobs.upsert_posts(spark, site), expected)


def test_append_inserts_only_new_ids(spark, site):
    old = loaded(site, "site_post_history")
    new = dump_file(site, POST_HISTORY).latest
    assert_rows(
        jobs.append_new_history(spark, site),
        (new[key] for key in new.keys() - old.keys()),
    )


def test_refresh_detects_changed_month_partitions(spark, site):
    old = group_by_month(loaded(site, "site_votes").values(), 4)
    new = group_by_month(dump_file(site, VOTES).latest.values(), 4)

    def get_expected_action(month: str) -> str:
        if old[month] and new[month]:
            return "kept" if set(old[month]) == set(new[month]) else "replaced"
        return "added" if new[month] else "dropped"

    expected = [
        (month, get_expected_action(month), len(old[month]), len(new[month]))
        for month in {*old, *new}
    ]
    assert_rows(jobs.refresh_vote_months(spark, site), expected)


def test_user_versions_use_snapshot_dates_for_validity_periods(spark, site):
    def extract_profiles(users: dict[int, tuple]) -> set[tuple]:
        return {(row[0], row[3], row[6], row[1]) for row in users.values()}

    old = extract_profiles(loaded(site, "site_users"))
    new = extract_profiles(dump_file(site, USERS).latest)
    rows_by_period = {
        (jobs.LOADED_ON, None, True): old & new,
        (jobs.LOADED_ON, jobs.DUMPED_ON, False): old - new,
        (jobs.DUMPED_ON, None, True): new - old,
    }
    expected = [
        (key, *period, *attrs)
        for period, rows in rows_by_period.items()
        for key, *attrs in rows
    ]
    assert_rows(jobs.user_versions(spark, site), expected)


def test_rejoin_split_rows_stops_at_first_successful_parse(spark, site):
    expected = []
    for schema in DUMP_SCHEMAS:
        start_line_id = None
        for line_id, line in read_file_lines(site, "dump_lines", f"{schema.name}.xml"):
            if is_xml_row(line):
                start_line_id, text = (
                    (line_id, line) if parse_xml(line) is None else (None, "")
                )
            elif (
                start_line_id is not None
                and (attrs := parse_xml(text := text + line)) is not None
            ):
                is_clean = not RowLine(start_line_id, text, attrs, schema).errors
                expected.append((start_line_id, line_id, schema.name, text, is_clean))
                start_line_id = None
    assert_rows(jobs.rejoin_split_rows(spark, site), expected)


def test_updated_dataset_release_includes_each_row_once(spark, site):
    expected = []
    for schema in DUMP_SCHEMAS:
        file = dump_file(site, schema)
        old = {row["Id"]: tuple(row.values()) for row in site_rows(site, schema)}
        after_append = file.latest | old
        invalid = (line for line in file.records if line.errors)
        recoverable = [
            line
            for line in invalid
            if None not in map(line.values.get, schema.required)
        ]
        after_replay = {line.row[0]: line.row for line in recoverable} | after_append
        n_values = sum(
            value is not None for row in after_replay.values() for value in row
        )
        stage_counts = (
            len(old),
            len(after_append) - len(old),
            len(after_replay) - len(after_append),
        )
        n_quarantined = len(file.rejected) - len(recoverable)
        expected.append(
            (schema.name, *stage_counts, n_quarantined, len(after_replay), n_values)
        )
    assert_rows(jobs.release_updated_dataset(spark, site), expected)


def test_erase_users_affects_only_closed_accounts(spark, site, folder, monkeypatch):
    dump_user_ids = {line.values["Id"] for line in dump_file(site, USERS).records}
    erased_ids = {row["Id"] for row in site_rows(site, USERS)} - dump_user_ids
    monkeypatch.setattr(Dataset, "fresh", lambda spark: Dataset(folder))
    report = jobs.erase_users(spark, site)
    expected = set()
    for schema in (USERS, BADGES, POSTS, COMMENTS, POST_HISTORY, VOTES):
        name = f"site_{snake_case(schema.name)}"
        remaining_rows = []
        for row in site_rows(site, schema):
            if schema in (USERS, BADGES) and row.get("UserId", row["Id"]) in erased_ids:
                expected.add((name, row["Id"], "deleted", None))
                continue
            roles = (
                r
                for r in ("Owner", "LastEditor", "")
                if row.get(f"{r}UserId") in erased_ids
            )
            columns = (
                c for r in roles for c in (f"{r}UserId", f"{r or 'User'}DisplayName")
            )
            if cleared_columns := [
                column for column in columns if row.get(column) is not None
            ]:
                expected.add((name, row["Id"], "cleared", len(cleared_columns)))
            remaining_rows.append((row | dict.fromkeys(cleared_columns)).values())
        assert_rows(Dataset(folder).read(schema), remaining_rows)
    assert_rows(report, expected)
