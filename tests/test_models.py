"""Test model prediction coverage and quality on held-out questions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean

import pytest
from pyspark.ml.functions import vector_to_array

from rowhouse.models import queries as models
from rowhouse.models.questions import with_word_vector, word_bucket_expr
from rowhouse.models.topics import question_topics
from rowhouse.schemas import POSTS
from rowhouse.sources.data_folder import read_site_table
from tests.support.compare import assert_rows
from tests.support.odd_site import write_site_table
from tests.support.records import stored_rows

CUTOFF = datetime(2019, 7, 1)


def posts_of_type(site, post_type: int) -> list[dict]:
    rows = (dict(zip(POSTS.names, row)) for row in set(stored_rows(site, "site_posts")))
    return [row for row in rows if row["PostTypeId"] == post_type]


def get_questions(site, held_out: bool) -> list[dict]:
    dated_questions = (row for row in posts_of_type(site, 1) if row["CreationDate"])
    return [
        row for row in dated_questions if (row["CreationDate"] >= CUTOFF) == held_out
    ]


def tags_of(question: dict) -> set[str]:
    return set(
        re.findall("<([^<>]+)>", (question["Tags"] or "").encode().lower().decode())
    )


def group_by_key(rows, key: str) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def test_predicts_close_probability_for_every_held_out_question(spark, site):
    held_out = {row["Id"]: row for row in get_questions(site, held_out=True)}
    predictions = models.predict_question_closed(spark, site).collect()
    assert_rows(
        (row[:2] for row in predictions),
        ((qid, bool(q["ClosedDate"])) for qid, q in held_out.items()),
    )
    probability_by_text = {}
    for qid, _, probability in predictions:
        text = (held_out[qid]["Title"] or "", held_out[qid]["Body"] or "")
        assert (
            0 <= probability == probability_by_text.setdefault(text, probability) <= 1
        )


def test_closed_question_classifier_meets_auc_threshold(spark, large_site):
    by_label = group_by_key(
        models.predict_question_closed(spark, large_site).collect(), "closed"
    )
    pairs = (
        (a.probability, b.probability) for a in by_label[True] for b in by_label[False]
    )
    auc = mean(
        (positive > negative) + (positive == negative) / 2
        for positive, negative in pairs
    )
    assert auc >= 0.65


def test_suggests_three_known_tags_for_every_held_out_question(spark, site):
    train_tags = set().union(*map(tags_of, get_questions(site, held_out=False)))
    ranks = range(1, min(3, len(train_tags)) + 1)
    suggestions = models.suggest_question_tags(spark, site).collect()
    expected = [
        (row["Id"], rank)
        for row in get_questions(site, held_out=True)
        for rank in ranks
    ]
    assert_rows((row[:2] for row in suggestions), expected)
    distinct_pairs = {
        (row.question_id, row.tag) for row in suggestions if row.tag in train_tags
    }
    assert len(distinct_pairs) == len(expected)


def test_tag_suggestions_outperform_most_frequent_baseline(spark, large_site):
    tag_counts = Counter(
        tag for row in get_questions(large_site, held_out=False) for tag in tags_of(row)
    )
    top_tags = {tag for tag, _ in tag_counts.most_common(3)}
    suggestions = group_by_key(
        models.suggest_question_tags(spark, large_site).collect(), "question_id"
    )
    true_tags = {
        q["Id"]: tags_of(q)
        for q in get_questions(large_site, held_out=True)
        if tags_of(q)
    }
    hit_rate = mean(
        any(row.tag in tags for row in suggestions[qid])
        for qid, tags in true_tags.items()
    )
    assert hit_rate >= mean(bool(tags & top_tags) for tags in true_tags.values()) + 0.08


def test_ranks_answers_for_every_eligible_held_out_question(spark, site):
    answers = group_by_key(posts_of_type(site, 2), "ParentId")
    labels, ranks = [], []
    for question in get_questions(site, held_out=True):
        ids, accepted_id = [row["Id"] for row in answers[question["Id"]]], question[
            "AcceptedAnswerId"
        ]
        if len(ids) > 1 and accepted_id in ids:
            labels += [
                (answer_id, question["Id"], answer_id == accepted_id)
                for answer_id in ids
            ]
            ranks += [(question["Id"], i + 1) for i in range(len(ids))]
    ranked = models.predict_accepted_answer(spark, site).collect()
    assert_rows((row[:3] for row in ranked), labels)
    assert_rows(((row.question_id, row.position) for row in ranked), ranks)


def test_answer_ranking_outperforms_random_baseline(spark, large_site):
    ranked = models.predict_accepted_answer(spark, large_site).collect()
    baseline = mean(
        1 / len(answers) for answers in group_by_key(ranked, "question_id").values()
    )
    assert mean(row.position == 1 for row in ranked if row.accepted) >= baseline + 0.08


def test_assigns_topic_distribution_to_every_question(spark, site):
    distributions = group_by_key(
        models.question_topics(spark, site).collect(), "question_id"
    )
    assert set(distributions) == {row["Id"] for row in posts_of_type(site, 1)}
    for topics in distributions.values():
        assert sum(row.weight for row in topics) == pytest.approx(1)
        assert [row.weight for row in topics if row.is_main] == [
            max(row.weight for row in topics)
        ]


def test_topic_model_separates_synthetic_topics(spark, tmp_path):
    # Each synthetic question samples its words from one of three disjoint vocabularies.
    rng = random.Random(0)
    vocabularies = [
        [stem + a + b for a in "abcdefghij" for b in "klmnopqrst"] for stem in "xyz"
    ]
    bodies = (" ".join(rng.choices(vocabularies[n % 3], k=30)) for n in range(300))
    rows = [{"Id": n, "PostTypeId": 1, "Body": body} for n, body in enumerate(bodies)]
    write_site_table(tmp_path, POSTS, rows)
    topics_df = question_topics(
        read_site_table(spark, str(tmp_path), POSTS), n_topics=6
    )
    topics = group_by_key(topics_df.where("is_main").collect(), "topic").values()
    assert (
        sum(max(Counter(r.question_id % 3 for r in topic).values()) for topic in topics)
        >= 285
    )


def test_word_vectors_cover_every_word_in_large_vocabulary(spark):
    words = spark.range(60_000).selectExpr(
        "id AS question_id", "concat('w', id) AS word"
    )
    questions = words.selectExpr(
        "*", "array(word) AS words", f"{word_bucket_expr('word', 64)} AS slot"
    )
    vectors = with_word_vector(questions, words, 64).select(
        "slot", vector_to_array("present")
    )
    assert vectors.toDF("slot", "present").where("present[slot] = 1").count() == 60_000
