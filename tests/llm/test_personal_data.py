"""Test PII detection against Python regexes, and redaction of identifying terms.

All personal data here is synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from rowhouse.llm import queries
from rowhouse.llm.personal_data import DisclosurePolicy, find_personal_data, sanitise
from tests.llm import corpus
from tests.llm.corpus import document, make_df, generate_text
from tests.support.compare import assert_rows


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def expected_base_report(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = (
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(PII_RULES))
    )
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_python_regexes(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        *"..@@+- ()_a\U0001f600é\n",
        "1",
        "00255",
        "256",
        "1.2.3.4",
        "a@b.c",
        "+1 555 010 0199",
    ]
    fragments += ["4111 1111 1111 1111", "+378282246310005", "99999999999."]
    rows = corpus.sample_rows("documents") + corpus.edge_case_documents()
    rows += [
        document(10_000 + i, "".join(rng.choices(fragments, k=14))) for i in range(1500)
    ]
    actual = queries.personal_data_spans(
        spark, corpus.write_documents(spark, tmp_path, rows)
    )
    assert_rows(
        actual.drop("spans"), [(row[0], *expected_base_report(row[1])) for row in rows]
    )


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 400_000 + " @",
        "1" * 400_000,
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
    ]
    texts.append(" ".join(f"u{i}@example.com" for i in range(20_000)))
    actual = find_personal_data(make_df(spark, map(document, range(len(texts)), texts)))
    assert_rows(
        actual.selectExpr("doc_id", "size(spans)"), enumerate([0, 0, 0, 1, 20_000])
    )


def test_term_spans_match_reference_disclosure_scoring(spark, as_if_large):
    rng = random.Random(7)
    texts = []
    for i in range(150):
        user_id = rng.randrange(12)
        words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(8)]
        words += [f"name{user_id}"] * rng.randrange(3) + [f"u{user_id}@example.com"] * (
            i % 4 > 0
        )
        texts.append(rng.sample(words, len(words)))
    texts += [texts[1]] * 5
    texts += [[f"w{i + 1}", f"lone{i}", f"lone.{i}@example.com"] for i in range(20)]

    def find_cooccurrences(words: tuple[str, ...]) -> set[tuple[str, str]]:
        windows = (
            (w, words[max(i - 3, 0) : i + 4]) for i, w in enumerate(words) if "@" in w
        )
        return {
            (entity, term)
            for entity, terms in windows
            for term in terms
            if "@" not in term
        }

    n_docs = len(texts)
    doc_frequency = Counter(word for words in texts for word in set(words))
    cooccurrence_counts = Counter(
        pair for words in texts for pair in find_cooccurrences(words)
    )
    support = Counter(
        pair for words in set(map(tuple, texts)) for pair in find_cooccurrences(words)
    )

    def score_disclosure(entity: str, term: str) -> float:
        prior = doc_frequency[entity] / n_docs
        smoothing = 0.5 * (support[entity, term] == 1)
        posterior = (cooccurrence_counts[entity, term] + smoothing * prior) / (
            doc_frequency[term] + smoothing
        )
        return math.log(posterior / prior) / -math.log(prior)

    identifying_pairs = {
        pair for pair in cooccurrence_counts if score_disclosure(*pair) >= 0.7
    }
    expected = [
        [
            term
            for term in words
            if any((entity, term) in identifying_pairs for entity in words)
        ]
        for words in texts
    ]
    docs = make_df(
        spark, (document(i, " ".join(words)) for i, words in enumerate(texts))
    )
    actual = sorted(
        find_personal_data(
            docs, DisclosurePolicy(max_disclosure=0.7, reach=3)
        ).collect()
    )
    terms = [
        [
            " ".join(texts[i])[span.start : span.end]
            for span in spans
            if span.kind != "email"
        ]
        for i, spans in actual
    ]
    assert terms == expected and any(expected)


def test_identifying_terms_are_generalised_or_redacted(spark):
    unchanged_rows = [
        document(10 + i, f"Ask the market {generate_text(i, 5)}") for i in range(60)
    ]
    unchanged_rows += corpus.edge_case_documents()
    redactions = {
        "\U0001f600 Ask Xaver Marlow: xm@example.com.": "\U0001f600 Ask [REMOVED] mar…: [EMAIL].",
        "XM@example.com (Marlow, Xaver)": "[EMAIL] (mar…, [REMOVED])",
        "+378282246310005 once": "[PHONE] once",
        "Just once 192.0.2.1": "[REMOVED] once [IP]",
    }
    docs = make_df(spark, [*unchanged_rows, *map(document, range(4), redactions)])
    redacted_df = sanitise(corpus.with_conflicting_columns(docs))
    expected = [*unchanged_rows, *map(document, range(4), redactions.values())]
    assert_rows(corpus.check_and_drop_conflicting_columns(redacted_df), expected)


def test_everywhere_policy_redacts_correlated_terms_when_protected_phrase_is_absent(
    spark,
):
    texts = [
        "the Blue Fever xq",
        "xq the blue fever",
        "the xq",
        *(f"the {i}" for i in range(200)),
    ]
    docs = make_df(spark, map(document, range(len(texts)), texts))
    redacted_df = sanitise(
        docs, DisclosurePolicy(protected=["blue fever"], everywhere=True)
    )
    expected = [
        "the [PROTECTED] [REMOVED]",
        "[REMOVED] the [PROTECTED]",
        "the [REMOVED]",
    ]
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(expected + texts[3:]))


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_df(spark, [])).collect() == []


def test_finds_every_occurrence_of_identifying_term_in_long_email_list(spark):
    # The member list is synthetic.
    n_members = 4000
    members = " ".join(f"quorvex member{i}@example.org" for i in range(n_members))
    rows = [document(1, f"old {members}"), document(2, f"new {members}")]
    rows += [document(i, generate_text(i, 20)) for i in range(3, 40)]
    actual = find_personal_data(make_df(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    expected = [(i, kind, n_members) for i in (1, 2) for kind in ("email", "removed")]
    assert sorted(actual.groupBy("doc_id", "kind").count().collect()) == expected


def test_redacts_name_when_entity_occurs_in_only_one_distinct_text(spark):
    # The names and addresses are synthetic.
    rows = [document(i, f"ask {generate_text(i, 5)}") for i in range(200)]
    pii_rows = [document(200, "ask Quorvex qx@example.com")]
    pii_rows += [document(i, "ask Ylwick 192.0.2.7") for i in range(201, 230)]
    redacted_rows = [document(200, "ask [REMOVED] [EMAIL]")]
    redacted_rows += [document(i, "ask [REMOVED] [IP]") for i in range(201, 230)]
    assert_rows(sanitise(make_df(spark, rows + pii_rows)), rows + redacted_rows)


def test_smoothing_prevents_false_positive_in_small_corpus(spark):
    # The email address is synthetic.
    rows = [
        document(0, "hello qx@example.com"),
        *(document(i, generate_text(i, 5)) for i in range(1, 8)),
    ]
    assert_rows(
        sanitise(make_df(spark, rows)), [document(0, "hello [EMAIL]"), *rows[1:]]
    )
