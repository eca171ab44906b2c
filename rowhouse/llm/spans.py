"""SQL expressions on *spans*: structs with a ``start`` and an exclusive ``end``, in code points.

All of them avoid O(text length * number of spans) running time.
"""

from __future__ import annotations

from collections.abc import Iterable

from rowhouse.functions.sql import is_one_of, let, quote

_DOUBLING_STEPS = f"array({', '.join(str(1 << bit) for bit in range(31))})"


def running_sums(values: str) -> str:
    """Compute the inclusive prefix sums of an integer array."""
    return _scan(values, "_own + coalesce(get(_sofar, _at - _step), 0)")


def running_maxima(values: str) -> str:
    return _scan(values, "greatest(_own, get(_sofar, _at - _step))")


def _scan(values: str, merge_expr: str) -> str:
    """Run a prefix scan with strides 1, 2, 4, ... Appending would copy the array per element."""
    steps = f"filter({_DOUBLING_STEPS}, _step -> _step < size(_items))"
    scan_step = f"(_sofar, _step) -> transform(_sofar, (_own, _at) -> {merge_expr})"
    return let("_items", values, f"aggregate({steps}, _items, {scan_step})")


def matches(text: str, pattern: str) -> str:
    """Find the leftmost non-overlapping matches as ``start, end, value``. Matches must be non-empty.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """
    widths = "transform(_found, (_match, _at) -> length(_gaps[_at]) + length(_match))"
    end_offsets = running_sums(let("_gaps", f"split({text}, {quote(pattern)})", widths))
    span = "struct(_end - length(_match) AS start, _end AS end, _match AS value)"
    spans = f"if(size(_found) = 0, array(), zip_with(_found, {end_offsets}, (_match, _end) -> {span}))"
    return let("_found", f"regexp_extract_all({text}, {quote(pattern)}, 0)", spans)


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace the given ``spans`` in the text. They must be sorted by start offset.

    ``replacement`` may reference ``span`` and ``width``, the number of its characters not covered
    by an earlier span. Spans fully covered by earlier ones are skipped.
    """
    gap = "array_join(slice(_chars, _done + 1, greatest(span.start - _done, 0)), '')"
    new_text = f"if(width > 0, {replacement}, '')"
    new_text = let("width", "span.end - greatest(span.start, _done)", new_text)
    segment = let(
        "_done", "coalesce(get(_reach, _at - 1), 0)", f"concat({gap}, {new_text})"
    )
    body = f"array_join(transform({spans}, (span, _at) -> {segment}), '')"
    result = f"concat({body}, substring({text}, element_at(_reach, -1) + 1))"
    result = let("_reach", running_maxima(f"{spans}.end"), result)
    result = let("_chars", f"split({text}, '')", result)
    return f"if(size({spans}) = 0, {text}, {result})"


def filter_by_kind(spans: str, kinds: Iterable[str]) -> str:
    return f"filter({spans}, span -> {is_one_of('span.kind', kinds)})"


def format_spans(spans: str) -> str:
    """Format the spans as a comma-separated list of ``kind:start:end``."""
    item = "concat_ws(':', span.kind, string(span.start), string(span.end))"
    return f"array_join(transform({spans}, span -> {item}), ',')"
