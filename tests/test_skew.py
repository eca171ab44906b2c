"""Test that plans for large, skewed data return the same rows as plans for small data."""

from __future__ import annotations

import pytest

from rowhouse.analytics import queries as analytics
from rowhouse.operators import ordered, skew
from rowhouse.plain_sql import plain_sql
from rowhouse.plans import queries as jobs
from tests.support.compare import assert_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [
        analytics.post_versions,
        analytics.revision_line_changes,
        analytics.comment_post_versions,
        analytics.post_url_history,
        analytics.history_type_summary,
        analytics.post_tag_table,
        analytics.question_threads,
        analytics.top_answerers_per_tag,
        jobs.export_tag_subset,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_when_hot_keys_are_split(
    spark, odd_site, as_if_large, query
):
    assert_rows(query(spark, odd_site), run_sql(odd_site, plain_sql(query)).fetchall())


def test_lag_and_lead_skip_all_null_slices(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 1, id % 50) AS key",
        "id",
        "if(id % 1000 < 9, -id, NULL) AS value",
    )
    window = "OVER (PARTITION BY key ORDER BY id)"
    calls = ("count(value)", "lag(value) IGNORE NULLS", "lead(value) IGNORE NULLS")
    window_exprs = (f"{call} {window}" for call in calls)
    result_df = ordered.with_neighbours(df.union(df), "key", ["id"], "value")
    assert "_slice" in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert_rows(result_df, df.selectExpr("*", *window_exprs).collect())


def test_hot_key_is_distributed_across_all_salt_buckets(spark, as_if_large):
    facts = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    salting = skew.Salting.measure(facts, "key")
    assert salting.lanes == {-1: salting.max_lanes}
    bucket_counts = salting.scatter(facts).groupBy("key", skew.SALT).count()
    assert (
        bucket_counts.selectExpr("max(count)").first()[0] < 2 * 2000 / salting.max_lanes
    )
