"""Aggregations grouped by lookup table labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowhouse.functions.sql import total
from rowhouse.functions.times import month_start
from rowhouse.lookups import label_expr
from rowhouse.operators.frames import summarize
from rowhouse.operators.records import parse_clean_rows
from rowhouse.operators.skew import lookup_join
from rowhouse.schemas import POSTS


def summarize_dump_post_types(lines: DataFrame) -> DataFrame:
    """Aggregate post counts, scores and body lengths by post type from raw ``Posts.xml`` lines."""
    return summarize(
        parse_clean_rows(lines, POSTS),
        [f"{label_expr('PostType', 'PostTypeId')} AS post_type"],
        "count(*) AS n_posts",
        "count(AcceptedAnswerId) AS n_accepted",
        f"{total('Score')} AS total_score",
        f"{total('length(Body)')} AS body_chars",
    )


def summarize_monthly_votes(votes: DataFrame) -> DataFrame:
    """Aggregate vote counts, distinct posts and bounty totals by month and vote type."""
    dated_votes = votes.where("creation_date IS NOT NULL").selectExpr(
        "id",
        "post_id",
        "vote_type_id",
        "bounty_amount",
        f"{month_start('creation_date')} AS month",
    )
    return summarize(
        dated_votes.distinct(),
        ["month", f"{label_expr('VoteType', 'vote_type_id')} AS vote_type"],
        "count(*) AS n_votes",
        "count(DISTINCT post_id) AS n_posts",
        f"{total('bounty_amount')} AS bounty_total",
    )


def summarize_history_by_post_type(history: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate events by history type and post type, using ``Missing`` if no post matches."""
    events = history.select(
        "id", "post_id", "post_history_type_id", "user_id", "creation_date"
    )
    post_types = posts.selectExpr(
        "id AS post_id", "post_type_id", "true AS found"
    ).distinct()
    return summarize(
        lookup_join(
            events.distinct(), post_types, "post_id", "left", key_sample=events
        ),
        [
            f"{label_expr('PostHistoryType', 'post_history_type_id')} AS history_type",
            f"if(found, {label_expr('PostType', 'post_type_id')}, 'Missing') AS post_type",
        ],
        "count(*) AS n_events",
        "count(DISTINCT post_id) AS n_posts",
        "count(DISTINCT user_id) AS n_users",
        "min(creation_date) AS first_at",
        "max(creation_date) AS last_at",
    )
