"""User analytics: activity summaries, cohort retention and active user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowhouse.functions.sql import is_one_of, total
from rowhouse.functions.times import month_start
from rowhouse.lookups import ANSWER, EDIT_HISTORY_TYPES, QUESTION
from rowhouse.operators.frames import summarize, union_all, union_with_label

# An HLL sketch with 2^14 registers takes at most 16 KB and has a standard error below 1%.
HLL_PRECISION = 14

_IS_EDIT = is_one_of("post_history_type_id", EDIT_HISTORY_TYPES)


def summarize_activity(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    history: DataFrame,
    badges: DataFrame,
) -> DataFrame:
    """Summarize posts, comments, edits and badges per user, including inactive users.

    The five tables are unioned instead of joined, so partial aggregation spreads a highly active
    user's rows across many tasks.
    """
    events = {
        "user": users.selectExpr("id", "id AS user_id"),
        "post": posts.where(f"post_type_id IN ({QUESTION}, {ANSWER})").selectExpr(
            "id", "owner_user_id AS user_id", "creation_date", "post_type_id", "score"
        ),
        "comment": comments.select("id", "user_id", "creation_date"),
        "edit": history.where(_IS_EDIT).select("id", "user_id", "creation_date"),
        "badge": badges.select("id", "user_id", "tag_based"),
    }
    user_activity = summarize(
        union_with_label(events, "kind").where("user_id IS NOT NULL").distinct(),
        ["user_id"],
        f"count_if(post_type_id = {QUESTION}) AS n_questions",
        f"count_if(post_type_id = {ANSWER}) AS n_answers",
        f"{total('score')} AS post_score",
        "count_if(kind = 'comment') AS n_comments",
        "count_if(kind = 'edit') AS n_edits",
        "count_if(kind = 'badge') AS n_badges",
        "count_if(tag_based) AS n_tag_badges",
        "max(creation_date) AS last_active_at",
        "any(kind = 'user') AS is_user",
    )
    return user_activity.where("is_user").drop("is_user")


def compute_cohort_retention(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that posted or commented in each month.

    Activity is deduplicated to one row per user and month before the join with users.
    """
    month = month_start("creation_date")
    valid_users = users.where("creation_date IS NOT NULL AND id IS NOT NULL")
    cohorts = valid_users.selectExpr("id AS user_id", f"{month} AS cohort").distinct()
    active_months = _union_contributions(posts, comments).selectExpr(
        "user_id", f"{month} AS month"
    )
    months_since = "(year(month) - year(cohort)) * 12L + month(month) - month(cohort)"
    active_counts = summarize(
        active_months.distinct().join(cohorts, "user_id").where("month >= cohort"),
        ["cohort", f"{months_since} AS months_since"],
        "count(*) AS n_active",
    )
    cohort_sizes = summarize(cohorts, ["cohort"], "count(*) AS cohort_size")
    return active_counts.join(cohort_sizes, "cohort").selectExpr(
        "*", "n_active / cohort_size AS retention"
    )


def estimate_active_users(
    posts: DataFrame, comments: DataFrame, history: DataFrame
) -> DataFrame:
    """Estimate daily and rolling 30-day active users for each day with activity.

    A user is active if they posted, commented or edited. Rows are scanned once to build an HLL
    sketch per day; each sketch is then merged into the 30 rolling windows that contain its day.
    """
    daily_sketches = summarize(
        _union_contributions(posts, comments, history.where(_IS_EDIT)),
        ["date(creation_date) AS own_day"],
        f"hll_sketch_agg(user_id, {HLL_PRECISION}) AS sketch",
    )
    estimates = summarize(
        daily_sketches.selectExpr("*", "explode(sequence(0, 29)) AS days_later"),
        ["date_add(own_day, days_later) AS day"],
        "max(if(days_later = 0, hll_sketch_estimate(sketch), NULL)) AS approx_users_day",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_users_30d",
    )
    return estimates.where("approx_users_day IS NOT NULL")


def _union_contributions(posts: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union the inputs' ``user_id`` and ``creation_date``, dropping rows where either is null."""
    dfs = [posts.selectExpr("owner_user_id AS user_id", "creation_date")]
    dfs += [df.select("user_id", "creation_date") for df in other_dfs]
    return union_all(dfs).where("user_id IS NOT NULL AND creation_date IS NOT NULL")
