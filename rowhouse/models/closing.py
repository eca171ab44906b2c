"""Predict whether a question will be closed, based on its text.

A single aggregation selects the words that correlate positively or negatively with closure. Only
those enter the regression, hashed into a fixed number of buckets to bound the model size.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from rowhouse.models.logistic import fit_predict_probability
from rowhouse.models.questions import split_questions, with_word_vector
from rowhouse.operators.frames import summarize
from rowhouse.storage.workspace import materialize, scratch_folder

NUM_HASH_BUCKETS = 1 << 14

# A word is predictive if it occurs in enough questions, and the number of those that are closed is
# at least this many standard deviations from the expected count.
MIN_QUESTIONS = 10
MIN_Z_SCORE = 3.5

_STRUCTURAL_FEATURES = {
    "log_length": "log1p(coalesce(length(body), 0))",
    "has_code_block": "coalesce(contains(body, '<pre'), false)",
}


def predict_closed(
    posts: DataFrame, cutoff: date, n_buckets: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Return the ``closed`` label and its ``probability`` for each question on or after the cutoff."""
    feature_exprs = (f"{expr} AS {name}" for name, expr in _STRUCTURAL_FEATURES.items())
    train_df, test_df = split_questions(
        posts, cutoff, "closed_date IS NOT NULL AS closed", *feature_exprs
    )
    with scratch_folder(posts.sparkSession) as scratch:
        train_df, test_df = materialize(train_df, scratch), materialize(test_df)
        vocabulary = materialize(_select_predictive_words(train_df))
        assemble = VectorAssembler(
            inputCols=[*_STRUCTURAL_FEATURES, "present"], outputCol="features"
        ).transform
        splits = (
            assemble(with_word_vector(df, vocabulary, n_buckets))
            for df in (train_df, test_df)
        )
        predictions = fit_predict_probability(*splits, "closed")
    return predictions.select("question_id", "closed", "probability")


def _select_predictive_words(questions: DataFrame) -> DataFrame:
    base_rate = questions.selectExpr("avg(int(closed))").first()[0] or 0.0
    expected = f"count(*) * {base_rate!r}D"
    word_stats = summarize(
        questions.selectExpr("closed", "explode(words) AS word"),
        ["word"],
        "count(*) AS n",
        f"abs(count_if(closed) - {expected}) AS surprise",
        f"sqrt({expected} * {1 - base_rate!r}D) AS deviation",
    )
    is_predictive = (
        f"n >= {MIN_QUESTIONS} AND try_divide(surprise, deviation) >= {MIN_Z_SCORE}"
    )
    return word_stats.where(is_predictive).select("word")
