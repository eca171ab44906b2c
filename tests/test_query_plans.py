"""Check physical plans for column pruning, predicate pushdown and operators that do not scale."""

from __future__ import annotations

import re

import pytest

from rowhouse.analytics import queries as analytics
from rowhouse.audits import queries as audits
from rowhouse.models import queries as models
from rowhouse.models.questions import tokenize_questions, split_questions
from rowhouse.schemas import POSTS
from rowhouse.sources.data_folder import read_site_table
from tests.support.session import settings

QUERIES_WITHOUT_TEXT_COLUMNS = [
    analytics.approx_active_users,
    analytics.comment_post_versions,
    analytics.history_type_summary,
    analytics.monthly_vote_types,
    analytics.post_score_timeline,
    analytics.question_threads,
    analytics.tag_monthly_trends,
    analytics.top_answerers_per_tag,
    analytics.user_activity,
    analytics.user_cohort_retention,
    audits.dangling_reference_report,
    audits.id_gap_ranges,
    audits.post_counter_audit,
]


def get_executed_plan(spark, query, site) -> str:
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        return query(spark, site)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", QUERIES_WITHOUT_TEXT_COLUMNS, ids=lambda query: query.__name__
)
def test_report_prunes_text_columns_and_uses_scalable_plan(
    spark, odd_site, as_if_large, query
):
    plan = get_executed_plan(spark, query, odd_site)
    assert re.findall(r"Broadcast|Cartesian|SinglePartition|Python", plan) == []
    assert re.findall(r"\b(?:body|text|about_me):string", plan) == []


def test_file_name_filter_is_pushed_down(spark, odd_site):
    plan = get_executed_plan(spark, analytics.post_type_summary, odd_site)
    assert "EqualTo(file_name,Posts.xml)" in plan


def test_as_of_filter_is_pushed_down(spark, odd_site):
    assert "LessThanOrEqual(creation_date," in get_executed_plan(
        spark, analytics.posts_as_of, odd_site
    )


def test_model_inputs_drop_body_before_shuffle_on_question_id(spark, odd_site):
    posts = read_site_table(spark, odd_site, POSTS)
    for questions in (
        tokenize_questions(posts),
        *split_questions(posts, models.CUTOFF, "tags"),
    ):
        plan = questions._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"Exchange \w+\((\w+)#\w+, \d+\)", plan) == ["question_id"]
        assert "body" not in plan.partition("Exchange")[0]
