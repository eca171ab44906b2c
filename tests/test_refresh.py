"""Test that table refreshes are incremental and idempotent."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from rowhouse.operators.merge import upsert
from rowhouse.plans.load import with_month
from rowhouse.plans.refresh import append_missing, apply_snapshot, refresh_months
from rowhouse.sinks.tables import Table
from tests.support.compare import assert_rows
from tests.support.files import snapshot_mtimes

ID_NAME_SCHEMA = "id bigint, name string"


def test_upsert_distinguishes_null_from_empty_and_is_idempotent(spark):
    target_df = spark.createDataFrame(
        [(1, None), (2, None), (2, None), (3, "a"), (4, "a")], ID_NAME_SCHEMA
    )
    source_df = spark.createDataFrame(
        [(1, None), (2, ""), (3, None), (5, None)], ID_NAME_SCHEMA
    )
    merged_df = upsert(target_df, source_df, "id")
    actions = ["unchanged", "updated", "updated", "kept", "inserted"]
    assert_rows(merged_df, zip(range(1, 6), [None, "", None, "a", None], actions))
    updated_df = merged_df.drop("action")
    assert_rows(
        upsert(updated_df, source_df, "id").drop("action"), updated_df.collect()
    )


def test_append_does_not_modify_existing_files(spark, folder):
    table = Table(folder / "t", ID_NAME_SCHEMA).write_if_empty(
        spark.createDataFrame([(5, "old")], ID_NAME_SCHEMA)
    )
    mtimes_before = snapshot_mtimes(folder)
    source_df = spark.createDataFrame([(5, "changed"), (1, "late")], ID_NAME_SCHEMA)
    assert_rows(append_missing(table, source_df), [(1, "late")])
    assert_rows(append_missing(table, source_df), [])
    assert_rows(table.read(), [(5, "old"), (1, "late")])
    assert mtimes_before.items() <= snapshot_mtimes(folder).items()


def test_refresh_rewrites_only_changed_month_partitions(spark, folder):
    def make_votes(*pairs):
        rows = [
            (vote_id, month and datetime(2020, month, 1)) for vote_id, month in pairs
        ]
        return spark.createDataFrame(rows, "id bigint, at timestamp_ntz")

    table = Table(folder / "t", "id bigint, at timestamp_ntz, month string", "month")
    table.write_if_empty(with_month(make_votes((1, 1), (2, 2), (3, 3)), "at"))
    mtimes_before = snapshot_mtimes(table.location / "month=2020-01")
    source_df = make_votes((1, 1), (9, 2), (4, None))

    report = refresh_months(table, source_df, "at", folder / "superseded")
    expected = [("2020-01", "kept", 1, 1), ("2020-02", "replaced", 1, 1)]
    assert_rows(
        report, [*expected, ("2020-03", "dropped", 1, 0), ("unknown", "added", 0, 1)]
    )
    assert_rows(table.read().drop("month"), source_df.collect())
    assert snapshot_mtimes(table.location / "month=2020-01") == mtimes_before
    rerun_report = refresh_months(table, source_df, "at", folder / "superseded")
    assert_rows(rerun_report.select("action"), [("kept",)] * 3)


def test_tracks_scd2_history_across_snapshots(spark, folder):
    jan, feb, mar = (date(2020, month, 1) for month in (1, 2, 3))

    def load_snapshot(snapshot_date, *rows):
        return apply_snapshot(
            folder / "versions",
            spark.createDataFrame(rows, ID_NAME_SCHEMA),
            "id",
            snapshot_date,
        )

    load_snapshot(jan, (1, None), (2, "a"), (3, "a"))
    load_snapshot(feb, (1, None), (2, "A"))
    load_snapshot(mar, (1, None), (2, "A"), (3, "a"))
    expected = [
        (1, jan, None, True, None),
        (2, jan, feb, False, "a"),
        (2, feb, None, True, "A"),
        (3, jan, feb, False, "a"),
        (3, mar, None, True, "a"),
    ]
    assert_rows(load_snapshot(mar, (1, None), (2, "A"), (3, "a")), expected)
    with pytest.raises(ValueError):
        load_snapshot(date(2020, 1, 15), (1, "too late"))
