"""Post analytics: question threads, score timelines, outbound links and hot posts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowhouse.functions.sql import total
from rowhouse.functions.text import normalize_host, extract_url_authorities
from rowhouse.functions.times import millis_between
from rowhouse.lookups import ANSWER, DOWN_VOTE, QUESTION, UP_VOTE
from rowhouse.operators.frames import summarize, union_all, union_with_label
from rowhouse.operators.skew import lookup_join

# A frequent-items sketch tracking k items has an error below this factor * total events / k.
_SKETCH_ERROR_FACTOR = 3

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def summarize_question_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Summarize each question's answers, comments, users, time to first answer and best answer.

    Answers and comments are aggregated per thread before being joined to their question.
    """
    questions = posts.where(f"post_type_id = {QUESTION}").selectExpr(
        "id AS question_id",
        "creation_date AS asked_at",
        "accepted_answer_id AS answer_id",
    )
    answers = (
        posts.where(
            f"post_type_id = {ANSWER} AND parent_id IS NOT NULL AND id IS NOT NULL"
        )
        .selectExpr(
            "parent_id AS question_id", "id AS answer_id", "creation_date", "score"
        )
        .distinct()
    )
    answer_stats = summarize(
        answers,
        ["question_id"],
        "count(*) AS n_answers",
        "min(creation_date) AS answered_at",
        "max_by(answer_id, struct(score, ~answer_id)) AS best_answer_id",
    )
    answer_keys = answers.selectExpr("question_id", "answer_id", "true AS is_answer")
    return (
        questions.distinct()
        .join(answer_keys, ["question_id", "answer_id"], "left")
        .join(answer_stats, "question_id", "left")
        .join(_aggregate_thread_participation(posts, comments), "question_id")
        .selectExpr(
            "question_id",
            "coalesce(n_answers, 0) AS n_answers",
            "n_comments",
            "n_users",
            f"{millis_between('asked_at', 'answered_at')} AS first_answer_ms",
            "best_answer_id",
            "is_answer IS NOT NULL AS has_accepted",
        )
    )


def build_score_timeline(votes: DataFrame) -> DataFrame:
    """Return up/down vote counts, running score and running peak per post and day with such votes.

    Votes are pre-aggregated by day, so even the busiest post's window has only one row per day.
    """
    scoring_votes = votes.where(
        f"vote_type_id IN ({UP_VOTE}, {DOWN_VOTE}) AND creation_date IS NOT NULL"
    )
    daily_votes = summarize(
        scoring_votes.selectExpr(
            "id", "post_id", "vote_type_id", "date(creation_date) day"
        ).distinct(),
        ["post_id", "day"],
        f"count_if(vote_type_id = {UP_VOTE}) AS n_up",
        f"count_if(vote_type_id = {DOWN_VOTE}) AS n_down",
    )
    running_window = "OVER (PARTITION BY post_id ORDER BY day ROWS UNBOUNDED PRECEDING)"
    running_scores = daily_votes.selectExpr(
        "*", f"sum(n_up - n_down) {running_window} AS score"
    )
    return running_scores.selectExpr("*", f"max(score) {running_window} AS peak_score")


def count_links_by_host(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count the links to each host in post bodies and comments, and the distinct posts involved.

    Links are extracted before deduplication to avoid shuffling the text.
    """
    text_sources = {
        "post": posts.selectExpr("id", "id AS post_id", "body AS text"),
        "comment": comments.select("id", "post_id", "text"),
    }
    links = (
        union_with_label(text_sources, "kind")
        .selectExpr(
            "kind", "id", "post_id", f"posexplode({extract_url_authorities('text')})"
        )
        .selectExpr("kind", "id", "post_id", "pos", f"{normalize_host('col')} AS host")
    )
    host_counts = summarize(
        links.distinct(),
        ["host"],
        "count_if(kind = 'post') AS n_post_links",
        "count_if(kind = 'comment') AS n_comment_links",
        "count(DISTINCT post_id) AS n_posts",
    )
    return host_counts.where("host != ''")


def find_hot_posts(*event_dfs: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Find posts that account for at least ``1 / threshold_divisor`` of all events, in one scan.

    Each task builds a fixed-size frequent-items sketch, so raw post ids are not shuffled. The
    sketch error is at most a quarter of the threshold, and the cutoff is lowered by that amount:
    there are no false negatives, and every reported post reaches at least half the threshold.
    """
    max_items_tracked = 4 * _SKETCH_ERROR_FACTOR * threshold_divisor
    post_ids = union_all(df.select("post_id") for df in event_dfs)
    sketches = summarize(
        post_ids.selectExpr(
            "post_id", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        ),
        ["merge_group"],
        f"approx_top_k_accumulate(post_id, {max_items_tracked}) AS sketch",
        "count(*) AS n",
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = summarize(
        sketches,
        ["true AS everything"],
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * threshold_divisor}) AS top",
        "sum(n) AS total_events",
    )
    top_posts = merged.selectExpr(
        "inline(top) AS (post_id, approx_events)", "total_events"
    )
    return top_posts.where(
        f"approx_events >= 0.75D * total_events / {threshold_divisor}"
    )


def _aggregate_thread_participation(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count each thread's comments and the distinct users who posted or commented in it."""
    thread_posts = posts.where(f"post_type_id IN ({QUESTION}, {ANSWER})").selectExpr(
        "id AS post_id",
        f"if(post_type_id = {QUESTION}, id, parent_id) AS question_id",
        "owner_user_id AS user_id",
    )
    comment_counts = summarize(
        comments, ["post_id", "user_id"], "count(DISTINCT id) AS n"
    )
    thread_lookup = thread_posts.select("post_id", "question_id").distinct()
    return summarize(
        union_all(
            [
                thread_posts,
                lookup_join(
                    comment_counts, thread_lookup, "post_id", key_sample=comments
                ),
            ]
        ),
        ["question_id"],
        f"{total('n')} AS n_comments",
        "count(DISTINCT user_id) AS n_users",
    )
