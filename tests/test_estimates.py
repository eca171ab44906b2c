"""Test that sketch-based reports stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from rowhouse.analytics import queries as analytics
from rowhouse.analytics.posts import find_hot_posts
from rowhouse.schemas import COMMENTS, POST_HISTORY, POSTS, VOTES
from tests.support.records import site_rows


def assert_hot_posts(report, exact_counts: Counter):
    n_events = exact_counts.total()
    estimates = {row.post_id: row for row in report.collect()}
    assert {
        post_id for post_id, n in exact_counts.items() if n >= n_events / 1000
    } <= set(estimates)
    for post_id, row in estimates.items():
        assert (
            exact_counts[post_id]
            >= n_events / 2000
            >= abs(row.approx_events - exact_counts[post_id])
        )
        assert row.total_events == n_events


def test_approx_hot_posts_are_within_error_bounds(spark, site):
    events = (
        row
        for schema in (VOTES, COMMENTS, POST_HISTORY)
        for row in site_rows(site, schema)
    )
    exact_counts = Counter(row["PostId"] for row in events)
    assert_hot_posts(analytics.approx_hot_posts(spark, site), exact_counts)


def test_find_hot_posts_when_cardinality_exceeds_sketch_capacity(spark):
    post_id_expr = """CASE
        WHEN id < 400 THEN -1 WHEN id % 2100 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"""
    events_df = spark.range(0, 400_000, 1, 4).selectExpr(f"{post_id_expr} AS post_id")
    assert_hot_posts(
        find_hot_posts(events_df), Counter(events_df.toArrow()["post_id"].to_pylist())
    )


def test_approx_active_users_are_within_error_bounds(spark, site):
    edits = [
        row
        for row in site_rows(site, POST_HISTORY)
        if 4 <= row["PostHistoryTypeId"] <= 9
    ]
    users_by_day = defaultdict(set)
    for row in site_rows(site, POSTS) + site_rows(site, COMMENTS) + edits:
        user_id = row.get("UserId", row.get("OwnerUserId"))
        if user_id is not None and row["CreationDate"]:
            users_by_day[row["CreationDate"].date()].add(user_id)

    report = analytics.approx_active_users(spark, site).collect()
    assert sorted(row.day for row in report) == sorted(users_by_day)
    for day, *estimates in report:
        users_30d = set().union(
            *(users_by_day[day - timedelta(days)] for days in range(30))
        )
        assert estimates == pytest.approx(
            [len(users_by_day[day]), len(users_30d)], rel=0.05, abs=2
        )
