"""Reject documents that are outliers among those of their own language and source.

No one cutoff suits German and English, or a forum and a code host. So each signal's quartiles are
sketched per language and source, and a document fails where it lies far outside them. Unlike a cut
at a percentile, that takes nothing from a source that is all clean. Only built-ins are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowhouse.functions.sql import let, quote, struct_of
from rowhouse.llm import sketches
from rowhouse.llm.documents import WORD_PATTERN, exclude_documents
from rowhouse.operators.frames import summarize
from rowhouse.operators.skew import lookup_join
from rowhouse.storage.workspace import materialize

# The base rules, which hold for every language and source.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

METRICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_capitals", "n_stutters"),
)


class QualitySignal(NamedTuple):
    """A ratio of measures, which one more occurrence raises by up to one in ``unit``.

    Where a group's quartiles are closer than ``least_spread``, its deciles give the spread. That is
    kept within ``least_spread``, as junk may reach the deciles, and equals it if they coincide.
    """

    name: str
    value: str
    least_spread: float
    two_sided: bool = False
    unit: str = "n_words"


SIGNALS = (
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 1.0, two_sided=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.025),
    QualitySignal(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.15, unit="n_lines"
    ),
    QualitySignal("capitals", "try_divide(n_capitals, word_chars)", 0.06),
    QualitySignal("stutters", "try_divide(n_stutters, n_words)", 0.05),
)

_PEER_GROUP_KEY = "to_json(array(string(lang), string(source)))"
_ROW_KEY = f"struct(doc_id, xxhash64(text) AS text_hash, {_PEER_GROUP_KEY} AS peers)"
_FAILS_BASE_RULES = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
)


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    tolerance: float = 3.0,
    min_peers: int = 200,
) -> DataFrame:
    """One row per row of ``doc_id, text, lang, source``, with its measures and its verdict.

    The columns are ``doc`` (the row's key), ``doc_id``, the ``MEASURES``, ``base_failed``,
    ``kept`` and ``outliers``, the names of the signals that lie over ``tolerance`` spreads beyond
    the quartiles of the document's peers. A text shorter than its peers' median gets more room,
    as its ratios are noisier. A value right on a threshold passes.

    The peers are the distinct texts of the same language and source that pass the base rules, so
    copies and repeated rows cannot set the standard. With fewer than ``min_peers`` of them, the
    whole language serves, and then the whole corpus. Null is a language or source like any other.
    A null or empty text has no words and fails the base rules. An empty table gives no rows.
    """
    measured = materialize(_compute_metrics(docs))
    thresholds = materialize(_compute_peer_quartiles(measured, signals, min_peers))
    flags = (f"if({_is_outlier(s, tolerance)}, {quote(s.name)}, NULL)" for s in signals)
    judged = lookup_join(measured, thresholds, "peers", "left").selectExpr(
        "*", f"array_compact(array({', '.join(flags)})) AS outliers"
    )
    kept = "NOT base_failed AND size(outliers) = 0 AS kept"
    return judged.selectExpr(
        "doc", "doc.doc_id", *METRICS, "base_failed", kept, "outliers"
    )


def drop_low_quality(docs: DataFrame, **rules) -> DataFrame:
    """The rows that ``judge_quality`` keeps under the same ``rules``, unchanged."""
    return exclude_documents(
        docs, evaluate_quality(docs, **rules).where("NOT kept"), _ROW_KEY
    )


def _compute_metrics(docs: DataFrame) -> DataFrame:
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
    }
    measures = struct_of({name: f"bigint({count})" for name, count in counts.items()})
    measures = let(
        "lines",
        rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
        measures,
    )
    measures = let("words", f"regexp_extract_all(text, {WORD_PATTERN}, 0)", measures)
    return (
        docs.selectExpr(
            f"{_ROW_KEY} AS doc", "string(lang) AS lang", "coalesce(text, '') AS text"
        )
        .selectExpr("doc", "doc.peers", "lang", f"inline(array({measures}))")
        .selectExpr("*", f"{_FAILS_BASE_RULES} AS base_failed")
    )


def _count_repeated_words(words: str) -> str:
    """How many words lie in a window that the text has twice. Sorting brings such together."""
    last = f"size({words}) - {REPEAT_WINDOW - 1}"
    window = f"concat_ws(' ', slice({words}, i, {REPEAT_WINDOW}))"
    twice = "filter(sorted, (w, i) -> w.text IN (get(sorted, i - 1).text, get(sorted, i + 1).text))"
    covered = (
        f"flatten(transform({twice}, w -> sequence(w.i, w.i + {REPEAT_WINDOW - 1})))"
    )
    in_order = (
        "sort_array(transform(windows, (w, i) -> named_struct('text', w, 'i', i)))"
    )
    count = let("sorted", in_order, f"size(array_distinct({covered}))")
    count = f"if(size(array_distinct(windows)) = size(windows), 0, {count})"
    count = let("windows", f"transform(sequence(1, {last}), i -> {window})", count)
    return f"if({last} < 2, 0, {count})"


def _compute_peer_quartiles(
    measured: DataFrame, signals: Sequence[QualitySignal], min_peers: int
) -> DataFrame:
    """Per language and source, ``quartiles`` by signal from the narrowest pool that is enough."""
    values = {"n_words": "n_words"} | {signal.name: signal.value for signal in signals}
    pairs = ", ".join(
        f"{quote(name)}, double({value})" for name, value in values.items()
    )
    texts = measured.where("NOT base_failed").select(
        "peers", "lang", "doc.text_hash", *METRICS
    )
    points = texts.distinct().selectExpr(
        "*", f"stack({len(values)}, {pairs}) AS (signal, value)"
    )
    pooled = sketches.build_sketches(
        points, ["peers", "lang", "signal"], "value"
    ).selectExpr(
        "*", "posexplode(array(peers, to_json(array(lang)), '[]')) AS (width, pool)"
    )
    pooled = materialize(pooled)

    keys = ["pool", "signal"]
    shares = {"bottom": 0.1, "low": 0.25, "median": 0.5, "high": 0.75, "top": 0.9}
    pools = summarize(
        sketches.estimate_quantiles(
            sketches.merge_sketches(pooled, keys), keys, shares
        ),
        ["pool"],
        "max(n) AS n",
        f"map_from_entries(collect_list(struct(signal, struct({', '.join(shares)})))) AS quartiles",
    ).where(f"n >= {min_peers} OR pool = '[]'")
    choices = lookup_join(
        pooled.select("peers", "width", "pool").distinct(), pools, "pool"
    )
    return summarize(choices, ["peers"], "min_by(quartiles, width) AS quartiles")


def _is_outlier(signal: QualitySignal, tolerance: float) -> str:
    ends = ("bottom", "low", "high", "top")
    bottom, low, high, top = (f"quartiles[{quote(signal.name)}].{end}" for end in ends)
    # However close the deciles are, a single occurrence must not make an outlier.
    wide = f"if({top} > {bottom}, greatest({top} - {bottom}, try_divide(1, {signal.unit})), NULL)"
    noise = "sqrt(greatest(1, try_divide(quartiles['n_words'].median, n_words)))"
    room = f"{tolerance} * greatest({high} - {low}, least({wide}, {signal.least_spread})) * {noise}"
    above = f"{signal.value} > {high} + {room}"
    return f"{above} OR {signal.value} < {low} - {room}" if signal.two_sided else above
