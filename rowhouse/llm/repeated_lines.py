"""Deduplicate runs of lines across the corpus, such as boilerplate, quotes and copied passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.fingerprints import row_hashes
from rowhouse.functions.sql import let, quote
from rowhouse.llm.documents import DOC_KEY, WORD_PATTERN, with_doc_key, unpack_with_text
from rowhouse.llm.spans import running_maxima
from rowhouse.llm.suffix_array import find_longest_repeats, sort_suffixes
from rowhouse.operators.frames import summarize, with_column_no_pushdown
from rowhouse.operators.skew import lookup_join
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import materialize, scratch_folder

_WHITE_SPACE = " \t\v\f\r"


def cut_repeated_lines(
    docs: DataFrame, min_words: int = 8, min_copies: int = 4
) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text`` and details of the removed lines.

    A maximal run of lines is removed if it has at least ``min_words`` words and the same run starts
    earlier in the same document or in a preceding one. In shorter runs, only lines that occur at
    least ``min_copies`` times in the corpus are removed. The first occurrence of a line is thus
    always kept, and later ones only if they are both short and rare, as coincidental repeats are;
    ``min_copies=2`` removes all duplicates. Lines are split on line feeds and trimmed before
    comparison. Blank lines neither count towards nor break a run, and are removed only inside one.

    ``runs`` lists the zero-based ``first_line, last_line`` and ``source_id``, a document with an
    earlier occurrence; runs may overlap. ``n_cut_lines`` is the number of lines removed.

    Null and empty texts are unchanged. Duplicate rows count as one document and get the same
    result. Documents are ordered by id, nulls last. Empty input returns no rows.
    """
    if min_words < 1 or min_copies < 2:
        raise ValueError("min_words must be at least 1, and min_copies at least 2")
    with scratch_folder(docs.sparkSession) as scratch:
        segments = materialize(_find_recurring_segments(docs, scratch), scratch)
        repeats = _find_repeats(segments, scratch)
        repeats_agg = "sort_array(collect_list(struct(at, length, source.doc_id AS source_id))) repeats"
        is_maximal = (
            "i = 0 OR r.at + r.length > repeats[i - 1].at + repeats[i - 1].length"
        )
        maximal_repeats = summarize(repeats, ["doc"], repeats_agg).selectExpr(
            "doc", f"filter(repeats, (r, i) -> {is_maximal}) AS repeats"
        )
        frequent_flags = _flag_frequent_lines(segments, min_copies, scratch)
        maximal_repeats = materialize(
            maximal_repeats.join(frequent_flags, "doc", "left")
        )
    joined = with_doc_key(docs).join(maximal_repeats, "doc", "left")
    removal_result = F.expr(
        f"if(repeats IS NULL, NULL, {_remove_runs('row.text', min_words)})"
    )
    return with_column_no_pushdown(joined, "cut", removal_result).selectExpr(
        "row",
        "coalesce(cut.text, row.text) AS text",
        "coalesce(cut.n_lines, 0L) AS n_cut_lines",
        "coalesce(cut.runs, array()) AS runs",
    )


def drop_repeated_lines(
    docs: DataFrame, min_words: int = 8, min_copies: int = 4
) -> DataFrame:
    """Apply ``cut_repeated_lines`` and drop documents that had all their words removed."""
    deduplicated = cut_repeated_lines(docs, min_words, min_copies)
    return unpack_with_text(
        deduplicated.where(f"n_cut_lines = 0 OR text RLIKE {WORD_PATTERN}")
    )


def _find_repeats(segments: DataFrame, scratch: Location) -> DataFrame:
    """Return repeats as ``doc, at, length, source``.

    Only the first occurrence of each distinct segment is added to the suffix array.
    """
    hashed = segments.selectExpr("*", *row_hashes(["symbols"]))
    first_occurrence = "min(struct(doc, at, symbols)) AS head"
    distinct_segments = materialize(
        summarize(hashed, ["hash1", "hash2"], first_occurrence), scratch
    )
    duplicates = (
        hashed.join(distinct_segments, ["hash1", "hash2"])
        .where("doc != head.doc OR at != head.at")
        .selectExpr("doc", "at", "size(symbols) AS length", "head.doc AS source")
    )
    suffixes, n_suffixes = sort_suffixes(distinct_segments.select("head.*"), scratch)
    return duplicates.union(find_longest_repeats(suffixes, n_suffixes, scratch))


def _find_recurring_segments(docs: DataFrame, scratch: Location) -> DataFrame:
    """Return ``doc, at, symbols`` for each segment of lines that all recur in the corpus.

    A repeat cannot extend beyond a segment. ``at`` is an index into the document's non-blank lines,
    and each symbol is the 128-bit hash of a line.
    """
    non_blank_lines = (
        rf"array_remove(transform(split(text, '\n'), line -> {_trim_line('line')}), '')"
    )
    lines = (
        docs.selectExpr(f"{DOC_KEY} AS doc", "text")
        .selectExpr("doc", f"posexplode({non_blank_lines}) AS (at, line)")
        .selectExpr("doc", "at", *row_hashes(["line"]))
    )
    recurring_lines = _filter_recurring_lines(materialize(lines, scratch), 2, scratch)
    lines_agg = (
        "sort_array(collect_set(struct(at, struct(hash1, hash2) AS symbol))) AS found"
    )
    starts = "filter(sequence(0, size(found) - 1), i -> i = 0 OR found[i].at > found[i - 1].at + 1)"
    symbols = "slice(found, i + 1, coalesce(get(starts, k + 1), size(found)) - i).symbol AS symbols"
    segments = let(
        "starts", starts, f"transform(starts, (i, k) -> (found[i].at at, {symbols}))"
    )
    return summarize(recurring_lines, ["doc"], lines_agg).selectExpr(
        "doc", f"inline({segments})"
    )


def _flag_frequent_lines(
    segments: DataFrame, min_copies: int, scratch: Location
) -> DataFrame:
    """Return ``doc`` and ``frequent``, flags indexed by ``at`` up to the last frequent line.

    Lines are counted from ``segments``, where duplicate rows are already merged into one document.
    """
    lines = segments.selectExpr("doc", "at", "posexplode(symbols)")
    frequent_lines = _filter_recurring_lines(
        lines.selectExpr("doc", "at + pos AS at", "col.*"), min_copies, scratch
    )
    padding = "array_repeat(false, p - coalesce(get(places, i - 1), -1) - 1)"
    flags = f"flatten(transform(places, (p, i) -> concat({padding}, array(true)))) AS frequent"
    return summarize(
        frequent_lines, ["doc"], "sort_array(collect_list(at)) places"
    ).selectExpr("doc", flags)


def _filter_recurring_lines(
    lines: DataFrame, min_copies: int, scratch: Location
) -> DataFrame:
    """Return the ``lines`` whose ``hash1, hash2`` pair occurs at least ``min_copies`` times."""
    counts = summarize(lines, ["hash1", "hash2 AS recurring"], "count(*) AS n")
    recurring_hashes = materialize(
        counts.where(f"n >= {min_copies}").drop("n"), scratch
    )
    return lookup_join(lines, recurring_hashes, "hash1").where("hash2 = recurring")


def _trim_line(line: str) -> str:
    """Build SQL to trim a line only if needed, as trimming a character set scans the whole line."""
    has_trailing_space = " OR ".join(
        f"endswith({line}, {quote(space)})" for space in _WHITE_SPACE
    )
    return f"if({line} < '!' OR {has_trailing_space}, btrim({line}, {quote(_WHITE_SPACE)}), {line})"


def _select_runs_to_remove(min_words: int) -> str:
    """Build SQL for long ``repeats`` and ``frequent`` parts of short ones, omitting nested runs."""
    leading_lines = f"transform(slice(filled, r.at + 1, least(r.length, {min_words})), i -> lines[i])"
    is_long = (
        f"regexp_count(array_join({leading_lines}, ' '), {WORD_PATTERN}) >= {min_words}"
    )
    repeat_end = "r.at + r.length - 1"
    frequent_positions = f"filter(sequence(r.at, {repeat_end}), p -> get(frequent, p))"
    starts = f"filter({frequent_positions}, p -> p = r.at OR get(frequent, p - 1) IS NOT TRUE)"
    ends = f"filter({frequent_positions}, p -> p = {repeat_end} OR get(frequent, p + 1) IS NOT TRUE)"
    to_range = (
        "(a, z) -> struct(a AS start, -z AS longest_first, z AS stop, r.source_id)"
    )
    full_range = f"zip_with(array(r.at), array({repeat_end}), {to_range})"
    ranges = f"transform(repeats, r -> if({is_long}, {full_range}, zip_with({starts}, {ends}, {to_range})))"
    outermost = "filter(parts, (r, i) -> i = 0 OR r.stop > reach[i - 1])"
    outermost = let("reach", running_maxima("parts.stop"), outermost)
    run = "struct(filled[r.start] AS first_line, filled[r.stop] AS last_line, r.source_id)"
    return let(
        "parts", f"sort_array(flatten({ranges}))", f"transform({outermost}, r -> {run})"
    )


def _remove_runs(text: str, min_words: int) -> str:
    """Build SQL for a struct of the deduplicated ``text``, removed line count and removed runs."""
    newly_removed = (
        "sequence(greatest(r.first_line, get(runs, i - 1).last_line + 1), r.last_line)"
    )
    remaining_text = (
        r"array_join(transform(array_except(numbers, gone), i -> lines[i]), '\n')"
    )
    result = f"struct({remaining_text} AS text, size(gone) AS n_lines, runs AS runs)"
    result = let("gone", f"flatten(transform(runs, (r, i) -> {newly_removed}))", result)
    result = let("runs", _select_runs_to_remove(min_words), result)
    result = let(
        "filled", f"filter(numbers, i -> {_trim_line('lines[i]')} != '')", result
    )
    result = let("numbers", "sequence(0, size(lines) - 1)", result)
    return let("lines", rf"split({text}, '\n')", result)
