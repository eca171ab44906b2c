"""Derive post versions from the revision history.

A post's *versions* are its timestamped history rows that contain a full body, ordered by timestamp
and then by id. Versions can be heavily skewed by post, so they are ordered with ``with_neighbours``
instead of a plain window. Where possible, text is reduced to digests before a shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rowhouse.functions import markdown
from rowhouse.functions.fingerprints import text_digest
from rowhouse.functions.sql import is_one_of
from rowhouse.functions.times import epoch_micros, floor_div
from rowhouse.lookups import FIELD_HISTORY_TYPES, CONTENT_HISTORY_TYPES
from rowhouse.operators.frames import summarize, union_all
from rowhouse.operators.ordered import with_neighbours

IS_BODY = is_one_of("post_history_type_id", FIELD_HISTORY_TYPES["body"])
IS_VERSION = f"{IS_BODY} AND creation_date IS NOT NULL"
IS_DATED_CONTENT_EVENT = f"{is_one_of('post_history_type_id', CONTENT_HISTORY_TYPES)} AND creation_date IS NOT NULL"

_MICROS = f"{epoch_micros('creation_date')} AS micros"


def build_version_chain(
    history: DataFrame, *extra_exprs: str, field: str = "body"
) -> DataFrame:
    """Return each version's ``post_id``, ``position`` and structs ``this``, ``previous``, ``next``.

    Each struct contains a version's ``id`` and the ``extra_exprs``, which are named SQL
    expressions. Set ``field`` to build the chain for titles or tags instead of bodies.
    """
    field_filter = is_one_of("post_history_type_id", FIELD_HISTORY_TYPES[field])
    versions = history.where(
        f"{field_filter} AND creation_date IS NOT NULL"
    ).selectExpr(
        "post_id", _MICROS, "id", f"struct({', '.join(['id', *extra_exprs])}) AS this"
    )
    return with_neighbours(versions, "post_id", ["micros", "id"], "this")


def post_versions(history: DataFrame) -> DataFrame:
    """Return each version's number, previous and next ids, validity period and text change flag."""
    chain = build_version_chain(
        history, "creation_date", f"{text_digest('text')} AS digest"
    )
    return chain.selectExpr(
        "this.id AS history_id",
        "post_id",
        "position AS version",
        "previous.id AS previous_id",
        "next.id AS next_id",
        "this.creation_date AS valid_from",
        "next.creation_date AS valid_to",
        "if(previous IS NULL, NULL, NOT this.digest <=> previous.digest) AS text_changed",
    )


def latest_field_aggregates() -> list[str]:
    """Build aggregates for a post's latest ``title``, ``body`` and ``tags`` rows, as structs."""
    row_struct = "struct(creation_date, id, text)"
    return [
        f"max(if({is_one_of('post_history_type_id', type_ids)}, {row_struct}, NULL)) AS {field}"
        for field, type_ids in FIELD_HISTORY_TYPES.items()
    ]


def get_posts_as_of(history: DataFrame, as_of_time: datetime) -> DataFrame:
    """Return each post's title, body, tags and change count as of ``as_of_time``.

    With partial aggregation, each task shuffles only its latest texts per post. Changes are counted
    separately, on ids alone, because a distinct count in that aggregation would shuffle every text.
    """
    events = history.where(
        f"{IS_DATED_CONTENT_EVENT} AND creation_date <= TIMESTAMP_NTZ '{as_of_time}'"
    )
    latest_fields = summarize(
        events,
        ["post_id"],
        *latest_field_aggregates(),
        "max(creation_date) AS changed_at",
    )
    change_counts = summarize(events, ["post_id"], "count(DISTINCT id) AS n_changes")
    text_exprs = (f"{field}.text AS {field}" for field in FIELD_HISTORY_TYPES)
    return latest_fields.join(change_counts, "post_id").selectExpr(
        "post_id", *text_exprs, "n_changes", "changed_at"
    )


def revision_blocks(history: DataFrame) -> DataFrame:
    """Return one row per text or code block in each body revision, numbered from 1."""
    bodies = history.where(IS_BODY).select("id", "post_id", "text").distinct()
    return bodies.selectExpr(
        "id", "post_id", f"posexplode({markdown.extract_blocks('text')})"
    ).selectExpr(
        "id AS history_id", "pos + 1L AS block_no", "post_id", "col.kind", "col.content"
    )


def count_line_changes(history: DataFrame) -> DataFrame:
    """Count the lines kept, added and removed by each version after a post's first.

    Lines are compared as multisets, so reordering is not a change. Each line is shuffled as a
    64-bit hash and compared only with lines of the adjacent version: for 1,000-line texts, the
    collision probability is below one in ten trillion.
    """
    line_hashes_expr = f"transform({markdown.extract_non_empty_lines('text')}, line -> xxhash64(line)) AS lines"
    edits = build_version_chain(history, line_hashes_expr).where("previous IS NOT NULL")
    return edits.selectExpr(
        "*", f"{_multiset_intersection_size('previous.lines', 'this.lines')} n_kept"
    ).selectExpr(
        "this.id AS history_id",
        "post_id",
        "previous.id AS previous_id",
        "n_kept",
        "size(this.lines) - n_kept AS n_added",
        "size(previous.lines) - n_kept AS n_removed",
    )


def match_comments_to_versions(comments: DataFrame, history: DataFrame) -> DataFrame:
    """Return the version current at each comment, the next version and the time until that edit.

    This as-of join sorts comments and versions into one timeline per post, which avoids joining
    each comment to every version of its post. On timestamp ties, the version sorts first.
    """
    versions = history.where(IS_VERSION).selectExpr(
        "post_id", _MICROS, "0 AS turn", "id"
    )
    dated_comments = comments.where("creation_date IS NOT NULL")
    timeline = union_all(
        [
            versions.selectExpr("*", "struct(id, micros) AS version"),
            dated_comments.selectExpr("post_id", _MICROS, "1 AS turn", "id"),
        ]
    )
    sequenced_events = with_neighbours(
        timeline, "post_id", ["micros", "turn", "id"], "version"
    )
    matched_comments = sequenced_events.where("turn = 1").selectExpr(
        "id AS comment_id",
        "post_id",
        "previous.id AS seen_history_id",
        "next.id AS next_history_id",
        f"{floor_div('next.micros - micros', 1000)} AS ms_to_next",
    )
    undated_comments = comments.where("creation_date IS NULL").selectExpr(
        "id AS comment_id", "post_id"
    )
    return union_all([matched_comments, undated_comments.distinct()])


def _multiset_intersection_size(left: str, right: str) -> str:
    """Build SQL for the multiset intersection size of two hash arrays, using one sort and one scan.

    Equal hashes sort together, with those from ``left`` first. Each occurrence in ``left`` can
    match at most one occurrence in ``right``.
    """
    sorted_entries = f"""sort_array(concat(
        transform({left}, item -> named_struct('item', item, 'step', -1)),
        transform({right}, item -> named_struct('item', item, 'step', 1))))"""
    n_unmatched = "if(state.item = entry.item, state.places, 0)"
    return f"""aggregate(
        {sorted_entries},
        named_struct('item', 0L, 'places', 0, 'taken', 0L),
        (state, entry) -> named_struct(
            'item', entry.item,
            'places', {n_unmatched} - entry.step,
            'taken', state.taken + int(entry.step = 1 AND {n_unmatched} > 0)),
        state -> state.taken)"""
