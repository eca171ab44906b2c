"""Tests for prefilter recall, checksum validation and redaction. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from rowhouse.llm import checksums, queries
from rowhouse.llm.secrets import RULES, SecretScanner, find_secrets, redact_secrets
from tests.llm import corpus
from tests.llm.corpus import document, make_df
from tests.support.compare import assert_rows

# Secret kind -> (pattern, capture group to check, minimum length of that group).
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def expected_report(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = (
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(SECRET_RULES))
    )
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def written(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


def test_spans_match_full_text_scan(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        *"==: \"'x\U0001f600İ",
        "token",
        "ſecret",
        "SECRET",
        "api_Key",
        "apikey",
        "passwd",
    ]
    fragments += [
        "password=",
        "secretoken=",
        "AKIA",
        "akia",
        "ABCDEFG",
        "0123456789",
        "abcdef",
    ]
    rows = corpus.sample_rows("documents") + corpus.edge_case_documents()
    rows += [
        document(10_000 + i, "".join(rng.choices(fragments, k=16))) for i in range(3000)
    ]
    rows += [document(20_000, "f" * 300_000), document(20_001, "token=" * 50_000)]
    result_df = queries.secret_spans(
        spark, corpus.write_documents(spark, tmp_path, rows)
    )
    assert_rows(result_df, [(row[0], *expected_report(row[1])) for row in rows])


def test_detects_only_tokens_with_valid_checksum():
    body = "MadeUpForThisTest".ljust(30, "x")
    token = body + written(zlib.crc32(body.encode()), checksums.BASE62, 6)
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    wallet = written(int.from_bytes(payload, "big"), checksums.BASE58, 111)
    scanner = SecretScanner(RULES)
    for kind, secret in {
        "github": f"ghp_{token}",
        "npm": f"npm_{token}",
        "wallet": wallet,
    }.items():
        assert scanner.spans(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
        assert scanner.spans(f"é {secret[:20]}Z{secret[21:]}.") == []


def test_bech32_checksum_matches_spec_test_vectors():
    assert checksums.has_bech32_check("A12UEL5L")
    assert checksums.has_bech32_check("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not checksums.has_bech32_check("A12UEL5M")


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----"
    secret_doc = document(1, f"\U0001f600 token={'0123' * 5} and {key}!")
    docs_df = corpus.with_conflicting_columns(
        make_df(spark, [secret_doc, *corpus.edge_case_documents()])
    )
    expected = [
        document(1, "\U0001f600 [SECRET] and [SECRET]!"),
        *corpus.edge_case_documents(),
    ]
    assert_rows(
        corpus.check_and_drop_conflicting_columns(redact_secrets(docs_df)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_df(spark, [])).collect() == []
