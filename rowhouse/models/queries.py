"""Entry points that train and apply the models on the posts in a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowhouse.models import acceptance, closing, tagging, topics
from rowhouse.schemas import POSTS
from rowhouse.sources.data_folder import read_site_table

CUTOFF = date(2019, 7, 1)


def predict_question_closed(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each new question will be closed.

    Only the title and body are used, so a question can be scored as soon as it is posted.
    """
    return closing.predict_closed(read_site_table(spark, data_dir, POSTS), cutoff)


def suggest_question_tags(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Suggest three tags for each new question.

    The model is trained on the tags of earlier questions and uses only title and body as input.
    """
    return tagging.suggest_tags(read_site_table(spark, data_dir, POSTS), cutoff)


def predict_accepted_answer(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Rank the answers to each new question by their probability of being accepted.

    Answer scores are excluded because they mostly accrue after the asker has accepted an answer.
    """
    return acceptance.rank_answers(read_site_table(spark, data_dir, POSTS), cutoff)


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on all questions and return each question's topic distribution.

    Tags are not used, so the topics can also reveal gaps in the tag list.
    """
    return topics.question_topics(read_site_table(spark, data_dir, POSTS))
