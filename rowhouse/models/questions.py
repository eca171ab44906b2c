"""Question preprocessing and feature extraction for the models."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.text import strip_markup
from rowhouse.lookups import QUESTION
from rowhouse.operators.frames import summarize
from rowhouse.operators.skew import lookup_join


def tokenize_questions(
    posts: DataFrame, *extra_cols: str, repeats: bool = True
) -> DataFrame:
    """Return one row per question with ``question_id``, lowercase ``words`` and ``extra_cols``.

    Rows are deduplicated by id after tokenization to avoid shuffling the raw bodies.
    """
    texts = posts.where(f"post_type_id = {QUESTION}").selectExpr(
        "id AS question_id",
        *extra_cols,
        f"concat_ws(' ', title, {strip_markup('body')}) AS text",
    )
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False
    )
    questions = tokenizer.transform(texts).drop("text")
    if not repeats:
        questions = questions.withColumn("words", F.array_distinct("words"))
    return questions.dropDuplicates(["question_id"])


def split_questions(
    posts: DataFrame, cutoff: date, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return tokenized questions before the cutoff and on or after it, with distinct words only."""

    def tokenize_period(comparison: str) -> DataFrame:
        period_posts = posts.where(
            f"creation_date {comparison} TIMESTAMP_NTZ '{cutoff}'"
        )
        return tokenize_questions(period_posts, *extra_cols, repeats=False)

    return tokenize_period("<"), tokenize_period(">=")


def with_word_vector(
    questions: DataFrame, vocabulary: DataFrame, n_buckets: int
) -> DataFrame:
    """Replace ``words`` with ``present``, a binary vector of the words found in ``vocabulary.word``.
    The vocabulary can be any size, since it is joined and words are hashed into buckets.
    """
    occurrences = questions.selectExpr(
        "question_id", "explode(array_distinct(words)) AS word"
    )
    matched = lookup_join(occurrences, vocabulary.select("word"), "word")
    terms = summarize(matched, ["question_id"], "collect_list(xxhash64(word)) AS terms")
    with_terms = questions.drop("words").join(terms, "question_id", "left")
    hashing_tf = HashingTF(
        numFeatures=n_buckets, binary=True, inputCol="terms", outputCol="present"
    )
    vectors = hashing_tf.transform(
        with_terms.withColumn("terms", F.expr("coalesce(terms, array())"))
    )
    return vectors.drop("terms")


def word_bucket_expr(word: str, n_buckets: int) -> str:
    """Build SQL for the hash bucket that ``with_word_vector`` assigns to a word."""
    return f"pmod(hash(xxhash64({word})), {n_buckets})"
