"""Tag analytics: post-tag mapping, monthly trends, co-occurrence and top answerers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowhouse.functions.sql import total
from rowhouse.functions.text import ascii_lower, extract_tags
from rowhouse.functions.times import month_start
from rowhouse.lookups import ANSWER, QUESTION
from rowhouse.operators.frames import summarize
from rowhouse.operators.skew import lookup_join


def post_tags(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per post and tag. ``tag_id`` is null if the tag is not in ``tags``."""
    tagged_posts = posts.where("tags != ''").select("id", "tags")
    post_tag_exprs = ["id AS post_id", f"explode({extract_tags()}) AS tag"]
    tag_ids = summarize(
        tags, [f"{ascii_lower('tag_name')} AS tag"], "min(id) AS tag_id"
    )
    joined = lookup_join(
        tagged_posts.distinct().selectExpr(*post_tag_exprs),
        tag_ids,
        "tag",
        "left",
        tagged_posts.selectExpr(*post_tag_exprs),
    )
    return joined.select("post_id", "tag", "tag_id")


def compute_monthly_trends(posts: DataFrame) -> DataFrame:
    """Compute each tag's monthly question count, share of questions and month-over-month change."""
    questions = (
        posts.where(f"post_type_id = {QUESTION} AND creation_date IS NOT NULL")
        .selectExpr("id", "tags", f"{month_start('creation_date')} AS month")
        .distinct()
    )
    question_tags = questions.selectExpr("month", f"explode({extract_tags()}) AS tag")
    # Each window partition holds at most one row per calendar month.
    window = "OVER (PARTITION BY tag ORDER BY month)"
    prev_month_count = (
        f"if(lag(month) {window} = add_months(month, -1), lag(n) {window}, 0)"
    )
    tag_counts = summarize(question_tags, ["tag", "month"], "count(*) AS n").selectExpr(
        "*", f"n - {prev_month_count} AS change"
    )
    monthly_totals = summarize(questions, ["month"], "count(*) AS n_all")
    return tag_counts.join(monthly_totals, "month").selectExpr(
        "tag", "month", "n AS n_questions", "n / n_all AS share", "change"
    )


def compute_cooccurrence(posts: DataFrame) -> DataFrame:
    """Compute the question count and ``lift`` for each pair of co-occurring tags.

    Pairs are generated from each question's short tag array, avoiding a self-join. Questions are
    grouped by tag array first, so each distinct array is expanded only once.
    """
    questions = (
        posts.where(f"post_type_id = {QUESTION}").select("id", "tags").distinct()
    )
    tag_lists = summarize(
        questions, [f"sort_array({extract_tags()}) AS names"], "count(*) AS n"
    )
    exploded = tag_lists.selectExpr("names", "n", "posexplode(names) AS (place, tag_a)")
    pair_counts = summarize(
        exploded.selectExpr(
            "tag_a", "explode(slice(names, place + 2, size(names))) AS tag_b", "n"
        ),
        ["tag_a", "tag_b"],
        "sum(n) AS n_questions",
    )
    tag_counts = summarize(exploded, ["tag_a"], "sum(n) AS n_a")
    n_tagged = tag_lists.selectExpr("sum(if(size(names) > 0, n, 0))").scalar()
    return (
        pair_counts.join(tag_counts, "tag_a")
        .join(tag_counts.toDF("tag_b", "n_b"), "tag_b")
        .withColumn("n_tagged", n_tagged)
        .selectExpr(
            "tag_a",
            "tag_b",
            "n_questions",
            "double(n_questions) * n_tagged / (double(n_a) * n_b) AS lift",
        )
    )


def rank_top_answerers(
    posts: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` users per tag by total answer score, breaking ties by lowest user id.

    Spark applies the per-tag limit within each task before shuffling for the ranking, so a hot
    tag does not send all its answerers to one partition.
    """
    answers = posts.where(
        f"post_type_id = {ANSWER} AND owner_user_id IS NOT NULL"
    ).selectExpr("id", "parent_id", "owner_user_id AS user_id", "score")
    questions = posts.where(f"post_type_id = {QUESTION}").selectExpr(
        "id AS parent_id", "tags"
    )
    tagged = lookup_join(
        answers.distinct(), questions.distinct(), "parent_id", key_sample=answers
    )
    totals = summarize(
        tagged.selectExpr("user_id", "score", f"explode({extract_tags()}) AS tag"),
        ["tag", "user_id"],
        "count(*) AS n_answers",
        f"{total('score')} AS total_score",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, user_id)"
    )
    top_answerers = totals.selectExpr("*", f"{rank_expr} AS place").where(
        f"place <= {top_n}"
    )
    display_names = users.selectExpr("id AS user_id", "display_name").distinct()
    return top_answerers.join(display_names, "user_id", "left").selectExpr(
        "tag",
        "bigint(place) AS position",
        "user_id",
        "display_name",
        "n_answers",
        "total_score",
    )
