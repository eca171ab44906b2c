"""Discover question topics with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from rowhouse.functions.sql import typed_literal
from rowhouse.models.questions import (
    tokenize_questions,
    with_word_vector,
    word_bucket_expr,
)
from rowhouse.operators.frames import ensure_min_partitions, summarize
from rowhouse.storage.workspace import materialize, materialize_measured, scratch_folder

# Every task holds the full topic-term matrix, so words are hashed into buckets to bound its size.
NUM_HASH_BUCKETS = 1 << 15
MIN_QUESTIONS_PER_WORD = 3

# Every iteration trains on all questions. The prior is weak, since many buckets may be empty.
_LDA_PARAMS = {
    "subsamplingRate": 1.0,
    "topicConcentration": 0.01,
    "learningOffset": 1e-9,
    "seed": 0,
}

N_TOP_WORDS = 8


def question_topics(
    posts: DataFrame,
    n_topics: int = 10,
    iterations: int = 20,
    n_buckets: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Return one row per question and topic, with the topic's ``weight`` and ``top_words``.

    A question's weights sum to 1, and ``is_main`` marks the highest. A question with no topical
    words gets uniform weights.
    """
    with scratch_folder(posts.sparkSession) as scratch:
        questions, n_questions = materialize_measured(
            tokenize_questions(posts), scratch, "count(*)"
        )
        topical_words = _select_topical_words(questions, n_questions, n_topics)
        vocabulary, n_words = materialize_measured(topical_words, scratch, "count(*)")
        mixtures, top_words = (
            questions.selectExpr("*", f"array_repeat(0D, {n_topics}) AS mix"),
            [],
        )
        if n_words:
            # Count each word once per question so that very long questions do not dominate.
            vectors = with_word_vector(questions, vocabulary, n_buckets)
            vectors = ensure_min_partitions(materialize(vectors, scratch))
            model = LDA(
                k=n_topics, maxIter=iterations, featuresCol="present", **_LDA_PARAMS
            ).fit(vectors)
            mixtures = model.transform(vectors).withColumn(
                "mix", vector_to_array("topicDistribution")
            )
            top_words = _top_words(model, vocabulary, n_buckets)
        mixtures = materialize(mixtures.select("question_id", "mix"))

    weights = mixtures.selectExpr(
        "question_id", "mix", "posexplode_outer(mix) AS (topic, weight)"
    )
    return weights.selectExpr(
        "question_id",
        "topic + 1L AS topic",
        f"if(array_max(mix) = 0, 1D / {n_topics}, weight) AS weight",
        "topic + 1 = array_position(mix, array_max(mix)) AS is_main",
        f"get({typed_literal(top_words, 'array<string>')}, topic) AS top_words",
    )


def _top_words(model: LDAModel, vocabulary: DataFrame, n_buckets: int) -> list[str]:
    """For each topic, return the most frequent word in each of its highest-weighted buckets."""
    top_word_expr = "max_by(word, struct(n_questions, word)) AS word"
    labels = summarize(
        vocabulary, [f"{word_bucket_expr('word', n_buckets)} AS slot"], top_word_expr
    )
    top_buckets = model.describeTopics(N_TOP_WORDS).selectExpr(
        "topic", "posexplode(termIndices) AS (place, slot)"
    )
    words_expr = (
        "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS words"
    )
    topics = summarize(top_buckets.join(labels, "slot", "left"), ["topic"], words_expr)
    return [topic.words for topic in sorted(topics.collect())]


def _select_topical_words(
    questions: DataFrame, n_questions: int, n_topics: int
) -> DataFrame:
    """Select words that tend to repeat within a question, so no stop word list is needed.

    A word specific to one of k topics is about k times as likely to occur in a text that already
    contains it, whereas a common word shows no such lift. The threshold is a lift of k / 3.
    """
    term_counts = summarize(
        questions.selectExpr(
            "question_id", "size(words) AS length", "explode(words) AS word"
        ),
        ["question_id", "length", "word"],
        "count(*) AS n",
    )
    word_stats = summarize(
        term_counts,
        ["word"],
        "count(*) AS n_questions",
        "sum(n / length) AS first_draws",
        "sum(n / length * (n - 1) / greatest(length - 1, 1)) AS second_draws",
    )
    lift = f"second_draws * {n_questions} / (first_draws * first_draws)"
    topical_words = word_stats.where(
        f"n_questions >= {MIN_QUESTIONS_PER_WORD} AND 3 * {lift} >= {n_topics}"
    )
    return topical_words.select("word", "n_questions")
