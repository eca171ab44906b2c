"""Suggest tags for a question from its text.

The model is a table that maps each word to the tags that are clearly more frequent in questions
containing that word than overall. Training and scoring use only aggregations and joins, so it
scales to vocabularies and tag lists whose word-by-tag matrix would not fit on one machine.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from rowhouse.functions.sql import typed_literal
from rowhouse.functions.text import extract_tags
from rowhouse.models.questions import split_questions
from rowhouse.operators.frames import summarize
from rowhouse.operators.skew import lookup_join
from rowhouse.storage.workspace import materialize, scratch_folder

# Pseudo-count of untagged questions added per word, so that rare words are not overweighted.
SMOOTHING = 5

# Minimum increase over a tag's baseline frequency for a word-tag pair to be kept. Frequencies sum
# to the mean number of tags per question, so this limits each word to a few dozen tags.
MIN_GAIN = 0.05

_TAG_SHARES = "array<struct<tag: string, share: double>>"


def suggest_tags(posts: DataFrame, cutoff: date, n_tags: int = 3) -> DataFrame:
    """Return the top ``n_tags`` tags per question from ``cutoff`` onward, ranked by ``position``.

    A tag's score is the sum of the squared gains of the question's words. If too few tags have a
    score, the most frequent tags fill the remaining positions.
    """
    train_df, test_df = split_questions(posts, cutoff, "tags")
    with scratch_folder(posts.sparkSession) as scratch:
        labeled_df = materialize(
            train_df.selectExpr("words", f"{extract_tags()} AS names"), scratch
        )
        tag_shares = materialize(_tag_shares(labeled_df))
        word_tag_weights = materialize(
            _compute_word_tag_weights(labeled_df, tag_shares)
        )
    top_tags = (
        tag_shares.orderBy(tag_shares["share"].desc(), "tag").limit(n_tags).collect()
    )
    fallback_tags = typed_literal([row.asDict() for row in top_tags], _TAG_SHARES)

    test_df = materialize(test_df.select("question_id", "words"))
    words = test_df.selectExpr("question_id", "explode_outer(words) AS word")
    matches = lookup_join(words, word_tag_weights, "word").selectExpr(
        "question_id", "inline(hints)"
    )
    candidates = matches.unionByName(
        test_df.selectExpr("question_id", f"inline({fallback_tags})"),
        allowMissingColumns=True,
    )
    scores = summarize(
        candidates, ["question_id", "tag"], "sum(weight) score", "max(share) share"
    )
    rank_expr = "row_number() OVER (PARTITION BY question_id ORDER BY score DESC, share DESC, tag)"
    ranked = scores.selectExpr("*", f"{rank_expr} AS place").where(f"place <= {n_tags}")
    return ranked.selectExpr("question_id", "bigint(place) AS position", "tag")


def _tag_shares(labeled_df: DataFrame) -> DataFrame:
    tags = labeled_df.selectExpr("explode(names) AS tag")
    return summarize(tags, ["tag"], f"count(*) / {max(labeled_df.count(), 1)} AS share")


def _compute_word_tag_weights(
    labeled_df: DataFrame, tag_shares: DataFrame
) -> DataFrame:
    """Return each word's tag weights in ``hints``, as integers so sums are order-independent."""
    # Append a null tag to count all questions that contain the word.
    tags_with_null = "concat(coalesce(names, array()), array(NULL))"
    pairs = labeled_df.selectExpr(
        f"explode({tags_with_null}) AS tag", "explode(words) AS word"
    )
    pair_counts = summarize(pairs, ["word", "tag"], "count(*) AS n")
    frequencies = pair_counts.selectExpr(
        "word",
        "tag",
        f"n / (max(n) OVER (PARTITION BY word) + {SMOOTHING}) AS frequency",
    )
    gains = lookup_join(
        frequencies.where(f"frequency >= {MIN_GAIN}"), tag_shares, "tag"
    )
    return summarize(
        gains.where(f"frequency - share >= {MIN_GAIN}"),
        ["word"],
        "collect_list(struct(tag, bigint(1e9 * pow(frequency - share, 2)) AS weight)) AS hints",
    )
