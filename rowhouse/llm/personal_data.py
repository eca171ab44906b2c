"""Remove personal data from texts, and with it the words that would give it away.

Patterns find the protected *entities*, such as an e-mail address. Blanking that is not enough while
its owner's name stands beside it. Following Sánchez and Batet ("C-sanitized", 2016), a term ``t``
discloses the share ``PMI(c; t) / IC(c)`` of an entity ``c``: their pointwise mutual information
over the entity's information content, both estimated from the whole corpus. Terms that disclose too
much are generalised, or removed if even their general form does. Only built-ins are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.sql import let, quote
from rowhouse.llm import spans
from rowhouse.llm.documents import with_doc_key, unpack_with_text
from rowhouse.operators.frames import summarize, with_column_no_pushdown
from rowhouse.operators.skew import lookup_join
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import materialize, materialize_measured, scratch_folder


class Detector(NamedTuple):
    """A ``pattern`` whose matches count if they pass the ``check``, SQL on ``found.value``.

    Matches with the same ``identity`` are one entity. Texts without the ``hint`` are not searched.
    """

    kind: str
    pattern: str
    check: str = "true"
    identity: str = "lower(found.value)"
    hint: str = ""


_DIGITS = "regexp_replace(found.value, '[^0-9]', '')"
_LUHN_TERM = (
    "(digit, i) -> if(i % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit) DIV 5)"
)
_LUHN_TERMS = f"transform(split(reverse({_DIGITS}), ''), {_LUHN_TERM})"
_LUHN_SUM = f"aggregate({_LUHN_TERMS}, 0L, (total, term) -> total + term)"

# Look-behinds and possessive repeats change no match. They keep the search linear and its stack
# flat on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(found.value, '[.]'), part -> try_cast(part AS int) <= 255)",
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"length({_DIGITS}) IN (14, 15, 16, 17, 18, 19) AND {_LUHN_SUM} % 10 = 0",
        _DIGITS,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) IN (10, 11, 12, 13, 14, 15)",
        _DIGITS,
        hint="+",
    ),
)

GENERALISED = "generalised"
REMOVED = "removed"

# A term is generalised to this many characters and an ellipsis, as is done with postal codes.
STEM_LENGTH = 3

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term counts as giving an entity away.

    Term and entity co-occur where at most ``reach`` words part them, and every such pair is scored.
    The term is sanitised if it discloses ``max_disclosure`` of the entity or more: in the texts
    that hold the entity or, with ``everywhere``, in all texts. ``protected`` lists further words or
    phrases to treat as entities, in any case.

    A pair that only one distinct text attests may be chance. It is scored as if the term stood in
    ``smoothing`` more texts, which hold the entity no more often than the corpus does.
    """

    max_disclosure: float = 0.9
    smoothing: float = 0.5
    reach: int = 10
    everywhere: bool = False
    protected: Sequence[str] = ()

    @property
    def detectors(self) -> tuple[Detector, ...]:
        phrases = "|".join(
            re.escape(p) for p in sorted(self.protected, key=len, reverse=True) if p
        )
        listed = Detector(
            "protected",
            f"(?iu)(?<!{_WORD_CHAR_PATTERN})(?:{phrases})(?!{_WORD_CHAR_PATTERN})",
        )
        return (*DETECTORS, listed) if phrases else DETECTORS


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of ``kind, start, end``.

    The kinds are those of the detectors, then ``generalised`` and ``removed`` for telling terms.
    Spans are sorted by start and then in that order of kinds. Those of different detectors may
    overlap; those of terms overlap no other.

    Null and empty texts have no spans. Equal texts get equal spans, whatever their ids. Copies and
    repeated rows count towards frequencies. An entity that is in every text has nothing to
    disclose. An empty table gives no rows.
    """
    return _detect_spans(docs, policy).select("doc_id", "spans")


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """The documents with each span replaced, by a stem such as ``Kow…`` or a label: ``[EMAIL]``."""
    found = _detect_spans(docs, policy).where("size(spans) > 0")
    by_text = materialize(
        summarize(found, ["text_hash AS doc"], "first(spans) AS spans")
    )
    replacement = f"if(span.kind = '{GENERALISED}', span.stem, concat('[', upper(span.kind), ']'))"
    rewritten = spans.replace_spans("row.text", "spans", replacement)
    rows = lookup_join(
        with_doc_key(docs, "xxhash64(coalesce(text, ''))"), by_text, "doc", "left"
    )
    return unpack_with_text(
        rows.selectExpr("row", f"if(spans IS NULL, row.text, {rewritten}) AS text")
    )


def _detect_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    detected = with_column_no_pushdown(
        texts, "mentions", F.expr(_find_entity_mentions(policy.detectors))
    )
    is_examined = "true" if policy.everywhere else "size(mentions) > 0"
    detected = detected.selectExpr(
        "doc_id",
        "xxhash64(text) AS text_hash",
        "mentions",
        f"if({is_examined}, text, NULL) text",
    )
    # The scratch folder holds texts with personal data, so the result must not depend on it.
    with scratch_folder(docs.sparkSession) as scratch:
        detected, n_texts = materialize_measured(detected, scratch, "count(*)")
        examined = materialize(
            _tokenise_texts(detected.where("text IS NOT NULL")), scratch
        )
        telling = materialize(
            _find_disclosing_forms(examined, texts, n_texts, policy, scratch), scratch
        )
        risks = materialize(
            _classify_disclosing_terms(examined, telling, policy), scratch
        )
        terms = materialize(_find_term_spans(examined, risks, policy), scratch)

        base = "transform(mentions, m -> struct(m.start, m.priority, m.end, m.kind, '' AS stem))"
        merged = f"sort_array(concat({base}, coalesce(terms, array())))"
        result = lookup_join(
            detected.drop("text"), terms, "text_hash", "left"
        ).selectExpr(
            "doc_id",
            "text_hash",
            f"transform({merged}, s -> struct(s.kind, s.start, s.end, s.stem)) AS spans",
        )
        return materialize(result)


def _find_entity_mentions(detectors: Sequence[Detector]) -> str:
    """The sorted spans of ``text`` that name an ``entity``."""
    found = []
    for priority, detector in enumerate(detectors):
        kind = quote(detector.kind)
        valid = f"filter({spans.matches('text', detector.pattern)}, found -> {detector.check})"
        entity = f"xxhash64({kind}, {detector.identity}) AS entity"
        mention = f"struct(found.start, {priority} AS priority, found.end, {kind} kind, {entity})"
        hinted = f"contains(text, {quote(detector.hint)})"
        found.append(f"if({hinted}, transform({valid}, found -> {mention}), array())")
    return f"sort_array(concat({', '.join(found)}))"


def _tokenise_texts(detected: DataFrame) -> DataFrame:
    """Per distinct text, its ``copies`` and ``tokens``: each a ``term`` or an ``entity``."""
    measures = (
        "count(*) AS copies",
        "first(text) AS text",
        "first(mentions) AS mentions",
    )
    blanked = spans.replace_spans("text", "mentions", "space(width)")
    words = let("rest", blanked, spans.matches("rest", f"{_WORD_CHAR_PATTERN}+"))
    term = "struct(w.start, w.end, lower(w.value) AS term, bigint(NULL) AS entity)"
    mention = "struct(m.start, m.end, string(NULL) AS term, m.entity)"
    tokens = (
        f"concat(transform({words}, w -> {term}), transform(mentions, m -> {mention}))"
    )
    return summarize(detected, ["text_hash"], *measures).selectExpr(
        "text_hash",
        "copies",
        "array_distinct(mentions.entity) AS entities",
        f"sort_array({tokens}) AS tokens",
    )


def _stem(term: str) -> str:
    return f"concat(left({term}, {STEM_LENGTH}), '…')"


def _expand_term_forms(terms: str) -> str:
    """The distinct terms and their generalisations."""
    return let(
        "terms", terms, f"array_union(terms, transform(terms, t -> {_stem('t')}))"
    )


def _find_disclosing_forms(
    examined: DataFrame,
    texts: DataFrame,
    n_texts: int,
    policy: DisclosurePolicy,
    scratch: Location,
) -> DataFrame:
    """The pairs ``entity, form`` in which a term, or a generalised one, discloses too much."""
    first = f"greatest(i - {policy.reach}, 0)"
    window = f"array_compact(slice(tokens, {first} + 1, i - {first} + {policy.reach} + 1).term)"
    context = f"if(t.entity IS NULL, NULL, struct(t.entity, {_expand_term_forms(window)} AS forms))"
    nearby = (
        examined.selectExpr(
            "*", f"inline(array_compact(transform(tokens, (t, i) -> {context})))"
        )
        .selectExpr("text_hash", "copies", "entity", "explode(forms) AS form")
        .distinct()
    )
    pairs = summarize(
        nearby, ["entity", "form"], "count(*) AS support", "sum(copies) AS n_both"
    )
    pairs = materialize(pairs, scratch)

    held = examined.selectExpr("copies", "explode(entities) AS entity")
    entity_counts = summarize(held, ["entity"], "sum(copies) AS n_entity")
    words = f"array_distinct(regexp_extract_all(lower(text), {quote(f'{_WORD_CHAR_PATTERN}+')}, 0))"
    forms = texts.selectExpr(f"explode({_expand_term_forms(words)}) AS form")
    form_counts = summarize(forms, ["form"], "count(*) AS n_form")

    counted = lookup_join(pairs, entity_counts, "entity")
    counted = lookup_join(counted, form_counts, "form", "left", key_sample=pairs)
    content = f"ln({n_texts}D / n_entity)"
    added = f"if(support = 1, {policy.smoothing}D, 0)"
    given_form = f"(n_both + {added} * n_entity / {n_texts}) / (greatest(n_form, n_both) + {added})"
    mutual = f"{content} + ln({given_form})"
    tells = f"n_entity < {n_texts} AND {mutual} >= {policy.max_disclosure} * {content}"
    return counted.where(tells).select("entity", "form")


def _classify_disclosing_terms(
    examined: DataFrame, telling: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """``text_hash, term, kind``: what is to become of each telling term of a text.

    A term is judged once per text. In a list of addresses it may stand beside each of them, and
    judging every place would pair them all with all.
    """
    telling_stems = telling.selectExpr("entity", "form AS stem", "true AS stem_tells")
    verdicts = (
        telling.selectExpr("entity", "form AS term", f"{_stem('form')} AS stem")
        .join(telling_stems, ["entity", "stem"], "left")
        .selectExpr(
            "*", f"stem_tells IS NULL AND length(term) > {STEM_LENGTH} AS stem_is_safe"
        )
    )
    terms = examined.selectExpr(
        "text_hash", "explode(array_distinct(tokens.term)) AS term"
    )
    if policy.everywhere:
        verdicts = summarize(verdicts, ["term"], "every(stem_is_safe) AS stem_is_safe")
        risks = lookup_join(terms, verdicts, "term")
    else:
        held = examined.selectExpr("text_hash", "explode(entities) AS entity")
        risks = lookup_join(terms, verdicts, "term").join(
            held, held.columns, "left_semi"
        )
    kind = f"if(every(stem_is_safe), '{GENERALISED}', '{REMOVED}') AS kind"
    return summarize(risks, ["text_hash", "term"], kind)


def _find_term_spans(
    examined: DataFrame, risks: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Per text, the spans of its telling ``terms``, wherever in the text they stand."""
    words = examined.join(risks, "text_hash", "left_semi").selectExpr(
        "text_hash", "inline(tokens)"
    )
    stem = f"if(kind = '{GENERALISED}', {_stem('term')}, '') AS stem"
    span = f"struct(start, {len(policy.detectors)} AS priority, end, kind, {stem})"
    decided = words.join(risks, ["text_hash", "term"])
    return summarize(decided, ["text_hash"], f"collect_list({span}) AS terms")
