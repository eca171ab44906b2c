"""Detect passwords, tokens and private keys in texts.

An Aho-Corasick automaton searches for the keywords of all rules at once. A rule's regex is tried
only at offsets where one of its keywords starts, and each match must pass the rule's check, which
verifies the checksum for formats that embed one. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.llm import spans
from rowhouse.llm.batches import iter_texts
from rowhouse.llm.checksums import (
    BASE58,
    BECH32,
    has_base58_check,
    has_bech32_check,
    has_crc32,
)
from rowhouse.llm.documents import unpack_with_text

# Keywords are matched against a normalised copy of the text. Hex strings have no fixed keyword, so
# FOLD_HEX maps lowercase hex digits to 0 and all else to a space, making a run of zeros the keyword.
FOLD_CASE = bytes(range(256)).lower()
FOLD_HEX = bytes(
    ord("0" if chr(code) in "0123456789abcdef" else " ") for code in range(256)
)


class SecretRule(NamedTuple):
    """A detection rule. Any ``pattern`` match that passes ``check`` must start with a keyword."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    check: Callable[[re.Match], bool] = bool
    fold: bytes = FOLD_CASE


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[1]) >= 12,
    ),
    SecretRule("access", ("akia",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    SecretRule("hex", ("0" * 16,), "[0-9a-f]+", fold=FOLD_HEX),
)

FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        "gh[pousr]_[A-Za-z0-9]{36}",
        lambda match: has_crc32(match[0]),
    ),
    SecretRule(
        "npm", ("npm_",), "npm_[A-Za-z0-9]{36}", lambda match: has_crc32(match[0])
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        f"[xyz]prv[{BASE58}]{{107}}",
        lambda match: has_base58_check(match[0]),
    ),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        lambda match: has_bech32_check(match[0]),
    ),
    SecretRule(
        "pem",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]+-----END \1-----",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``kind, start, end``, for each row of ``docs``.

    Each rule finds its leftmost non-overlapping matches and drops those that fail its check. A span
    covers the full match, with offsets in code points. Spans are sorted by start, then by rule, and
    spans from different rules may overlap.

    Rows are scanned independently, so null and duplicate ids do not affect the result. Null and
    empty texts have no spans. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", _scan_secret_spans(F.col("text"), rules).alias("spans")
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each span detected by ``find_secrets`` with ``[SECRET]``."""
    secret_spans = _scan_secret_spans(F.col("text"), rules).alias("spans")
    detected = docs.select(F.expr("struct(*) AS row"), secret_spans)
    redacted_text = spans.replace_spans("row.text", "spans", "'[SECRET]'")
    return unpack_with_text(detected.selectExpr("row", f"{redacted_text} AS text"))


def _scan_secret_spans(text: Column, rules: Sequence[SecretRule]) -> Column:
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array(map(scanner.spans, iter_texts(texts)), _SPANS_TYPE)

    return F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>")(text)


class SecretScanner:
    """Scans text using the compiled rule patterns and one automaton per normalisation table."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_index, rule in enumerate(rules):
            automaton = self._automata[rule.fold]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (len(keyword), rule_index)]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        ascii_bytes = text.encode("ascii", errors="replace")
        keyword_hits = sorted(
            (end_index + 1 - length, rule_index)
            for fold_table, automaton in self._automata.items()
            for end_index, rule_entries in automaton.iter(
                ascii_bytes.translate(fold_table).decode()
            )
            for length, rule_index in rule_entries
        )
        secret_spans = []
        resume_offsets = [0] * len(self._rules)
        for start, rule_index in keyword_hits:
            rule, pattern = self._rules[rule_index]
            if start >= resume_offsets[rule_index] and (
                match := pattern.match(text, start)
            ):
                resume_offsets[rule_index] = match.end()
                if rule.check(match):
                    secret_spans.append((rule.kind, start, match.end()))
        return secret_spans
