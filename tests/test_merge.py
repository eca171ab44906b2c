"""Test that deduplication removes duplicates without shuffling unique rows."""

from __future__ import annotations

from rowhouse.operators.merge import deduplicate_by_key
from tests.support.compare import assert_rows
from tests.support.plans import operator_metrics

ROWS = [(key, f"{key}".ljust(1000)) for key in [None, *range(99)]]


def make_df_with_duplicates(spark):
    return spark.createDataFrame(ROWS + ROWS[:2] * 2, "id bigint, text string")


def test_shuffles_only_rows_with_duplicate_keys(spark):
    deduplicated_df = deduplicate_by_key(make_df_with_duplicates(spark), "id")
    assert_rows(deduplicated_df, ROWS)
    assert 0 < sum(operator_metrics(deduplicated_df, "shuffleRecordsWritten")) <= 6


def test_removes_duplicates_when_keys_exceed_broadcast_threshold(spark, as_if_large):
    assert_rows(deduplicate_by_key(make_df_with_duplicates(spark), "id"), ROWS)
