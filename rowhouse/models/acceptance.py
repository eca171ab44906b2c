"""Rank a question's answers by how likely the asker is to accept them."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.times import millis_between
from rowhouse.lookups import ANSWER, QUESTION
from rowhouse.models.logistic import fit_predict_probability
from rowhouse.operators.frames import summarize
from rowhouse.operators.ordered import with_neighbours
from rowhouse.operators.skew import lookup_join
from rowhouse.storage.workspace import materialize


def _log_seconds_between(start: str, end: str) -> str:
    return f"log1p(greatest({millis_between(start, end)}, 0) / 1000)"


# Features available when an answer is read. Scores and counters come later and would leak the label.
FEATURES = (
    "log_length - mean_log_length",
    "int(has_code_block)",
    "int(has_link)",
    "int(owner_user_id = asker_id)",
    "int(creation_date IS NULL)",
    "int(creation_date = first_answered_at)",
    _log_seconds_between("asked_at", "creation_date"),
    _log_seconds_between("first_answered_at", "creation_date"),
    "ln(n_answers)",
)


def rank_answers(posts: DataFrame, cutoff: date) -> DataFrame:
    """Rank the answers to contested questions asked on or after the cutoff.

    ``position`` orders each question's answers by descending probability of acceptance.
    A question is contested if it has two or more answers and one of them was ``accepted``.
    """
    feature_exprs = ", ".join(f"coalesce(double({feature}), 0)" for feature in FEATURES)
    answers = materialize(_contested_answers(posts)).withColumn(
        "features", array_to_vector(F.expr(f"array({feature_exprs})"))
    )
    is_before_cutoff = f"asked_at < TIMESTAMP_NTZ '{cutoff}'"
    train_df = answers.where(is_before_cutoff)
    test_df = answers.where(f"NOT {is_before_cutoff}")
    predictions = fit_predict_probability(train_df, test_df, "accepted")
    with_sort_key = predictions.selectExpr(
        "answer_id", "question_id", "accepted", "1 - probability AS doubt"
    )
    ranked = with_neighbours(
        with_sort_key, "question_id", ["doubt", "answer_id"], "answer_id"
    )
    return ranked.select("answer_id", "question_id", "accepted", "position")


def _contested_answers(posts: DataFrame) -> DataFrame:
    answers = posts.where(
        f"post_type_id = {ANSWER} AND parent_id IS NOT NULL"
    ).selectExpr(
        "id AS answer_id",
        "parent_id AS question_id",
        "owner_user_id",
        "creation_date",
        "log1p(coalesce(length(body), 0)) AS log_length",
        "contains(body, '<pre') AS has_code_block",
        "contains(body, '<a ') AS has_link",
    )
    questions = posts.where(
        f"post_type_id = {QUESTION} AND creation_date IS NOT NULL"
    ).selectExpr(
        "id AS question_id",
        "accepted_answer_id",
        "owner_user_id AS asker_id",
        "creation_date AS asked_at",
    )
    answer_keys = answers.selectExpr(
        "question_id", "answer_id AS accepted_answer_id"
    ).distinct()
    answer_stats = summarize(
        answers.distinct(),
        ["question_id"],
        "count(*) AS n_answers",
        "min(creation_date) AS first_answered_at",
        "avg(log_length) AS mean_log_length",
    )
    contested = (
        questions.distinct()
        .join(answer_keys, answer_keys.columns)
        .join(answer_stats.where("n_answers > 1"), "question_id")
    )
    joined = lookup_join(
        answers.distinct(), contested, "question_id", key_sample=answers
    )
    return joined.selectExpr("*", "answer_id = accepted_answer_id AS accepted")
