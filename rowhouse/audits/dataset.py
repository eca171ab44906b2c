"""Validate a loaded dataset before publishing. Input tables use snake_case column names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rowhouse.functions.fingerprints import text_digest
from rowhouse.functions.sql import typed_literal, identifier, is_one_of, total
from rowhouse.functions.times import epoch_micros
from rowhouse.lookups import ANSWER, DOWN_VOTE, FIELD_HISTORY_TYPES, QUESTION, UP_VOTE
from rowhouse.operators.frames import summarize, union_all, union_with_label

POSTS, USERS = "site_posts", "site_users"

# Foreign keys to posts and users, as {table: {column: referenced table}}.
FOREIGN_KEYS = {
    POSTS: {
        "accepted_answer_id": POSTS,
        "parent_id": POSTS,
        "owner_user_id": USERS,
        "last_editor_user_id": USERS,
    },
    "site_comments": {"post_id": POSTS, "user_id": USERS},
    "site_post_history": {"post_id": POSTS, "user_id": USERS},
    "site_votes": {"post_id": POSTS, "user_id": USERS},
    "site_post_links": {"post_id": POSTS, "related_post_id": POSTS},
    "site_tags": {"excerpt_post_id": POSTS, "wiki_post_id": POSTS},
    "site_badges": {"user_id": USERS},
}

# A 64-bit id splits into a 6-bit offset within a bitmap word, then the bits for each window level.
_WORD_BITS = 6
_LEVEL_BITS = (12, 14, 16, 16)

# Word indexes start at the minimum possible id, so the top level spans negative and positive ids.
_NEGATIVE_WORDS = 2 ** (63 - _WORD_BITS)


def count_orphaned_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total and orphaned references for each foreign key column.

    References are pre-aggregated by key, so a heavily referenced post is only one row in the join.
    """
    columns = [
        (table, column) for table, keys in FOREIGN_KEYS.items() for column in keys
    ]

    def unpivot_foreign_keys(table: str) -> DataFrame:
        keys = FOREIGN_KEYS[table]
        stack_args = (
            f"{columns.index((table, name))}, {keys[name] == USERS}, {name}"
            for name in keys
        )
        stack_expr = f"stack({len(keys)}, {', '.join(stack_args)}) AS (column_no, is_user, value)"
        return tables[table].selectExpr("id", stack_expr).where("value IS NOT NULL")

    reference_counts = summarize(
        union_all(map(unpivot_foreign_keys, FOREIGN_KEYS)),
        ["column_no", "is_user", "value"],
        "count(DISTINCT id) AS n",
    )
    primary_keys = union_all(
        tables[name].selectExpr(
            f"{name == USERS} AS is_user", "id AS value", "true AS found"
        )
        for name in (POSTS, USERS)
    )
    return _aggregate_per_column(
        reference_counts.join(primary_keys.distinct(), ["is_user", "value"], "left"),
        columns,
        f"{total('n')} AS n_references",
        f"{total('if(found, 0, n)')} AS n_dangling",
        "count(if(found, NULL, value)) AS n_missing_ids",
    )


def find_stale_counters(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Find post scores, comment counts and answer counts that differ from recomputed values."""
    events = {
        "post": posts.selectExpr(
            "id",
            "id AS post_id",
            "post_type_id",
            "score",
            "comment_count",
            "answer_count",
        ),
        "answer": posts.where(f"post_type_id = {ANSWER}").selectExpr(
            "id", "parent_id AS post_id"
        ),
        "comment": comments.select("id", "post_id"),
        "vote": votes.where(f"vote_type_id IN ({UP_VOTE}, {DOWN_VOTE})").selectExpr(
            "id", "post_id", f"if(vote_type_id = {UP_VOTE}, 1, -1) AS points"
        ),
    }
    post_totals = summarize(
        union_with_label(events, "kind").distinct(),
        ["post_id"],
        "any(kind = 'post') AS is_post",
        f"any(post_type_id = {QUESTION}) AS is_question",
        *(
            f"max({counter}) AS {counter}"
            for counter in ("score", "comment_count", "answer_count")
        ),
        f"{total('points')} AS points",
        "count_if(kind = 'comment') AS n_comments",
        "count_if(kind = 'answer') AS n_answers",
    )
    counters = post_totals.where("is_post").selectExpr(
        "post_id",
        """stack(3,
            'score', score, points, true,
            'comment_count', comment_count, n_comments, true,
            'answer_count', answer_count, n_answers, is_question
        ) AS (counter, stored, recounted, applies)""",
    )
    return counters.where("applies AND NOT stored <=> recounted").drop("applies")


def find_stale_fields(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Find post titles and tags that differ from the latest history row for that field.

    Non-null fields with no history are also reported. Bodies cannot be compared, because posts
    store them as HTML and the history stores them as Markdown.
    """
    is_title, is_tags = (
        is_one_of("post_history_type_id", FIELD_HISTORY_TYPES[field])
        for field in ("title", "tags")
    )
    changes = history.where(
        f"({is_title} OR {is_tags}) AND creation_date IS NOT NULL"
    ).selectExpr(
        "post_id",
        f"if({is_title}, 'title', 'tags') AS field",
        "struct(creation_date, id, text) AS change",
    )
    stored = posts.selectExpr(
        "id AS post_id",
        "true AS is_post",
        "stack(2, 'title', title, 'tags', tags) AS (field, stored)",
    )
    fields = summarize(
        union_all([stored, changes]),
        ["post_id", "field"],
        "any(is_post) AS is_post",
        "max(stored) AS stored",
        "max(change) AS latest",
    )
    return fields.where("is_post AND NOT stored <=> latest.text").selectExpr(
        "post_id",
        "field",
        "stored",
        "latest.text AS in_history",
        "latest.id AS history_id",
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, empty string count, exact distinct count, min and max.

    Values are mapped to integers so that all types share one report schema: strings to their
    length, booleans to 0 or 1, and timestamps to epoch microseconds. Each table is scanned once.
    """
    columns, unpivoted_dfs = [], []
    for table, df in tables.items():
        offset = len(columns)
        columns += [(table, name) for name in df.columns]
        values = ", ".join(
            _profile_value_expr(identifier(name), dtype) for name, dtype in df.dtypes
        )
        exploded = df.selectExpr(f"posexplode(array({values}))")
        unpivoted_dfs.append(
            exploded.selectExpr(f"pos + {offset} AS column_no", "col.*")
        )
    values = summarize(
        union_all(unpivoted_dfs), ["column_no", "measure", "text"], "count(*) AS n"
    )
    return _aggregate_per_column(
        values,
        columns,
        f"{total('n')} AS n_rows",
        f"{total('if(measure IS NULL, n, 0)')} AS n_null",
        f"{total('if(octet_length(text) = 0, n, 0)')} AS n_empty",
        "count(measure) AS n_distinct",
        "min(measure) AS min_value",
        "max(measure) AS max_value",
    )


def find_id_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find gaps in each table's id sequence, as inclusive ``gap_start`` to ``gap_end`` ranges.

    Ids are packed into 64-bit bitmap words before the shuffle, which also deduplicates them. Gaps
    within a word come from its unset bits. Gaps between words are found hierarchically: each window
    spans at most 65,536 blocks of the level below, which avoids a single-task global sort.
    """
    bitmaps = summarize(
        union_with_label({table: df.select("id") for table, df in tables.items()}),
        ["table_name", f"shiftright(id, {_WORD_BITS}) + {_NEGATIVE_WORDS} AS block"],
        "bit_or(shiftleft(1L, int(id & 63))) AS bits",
        "min(id) AS low",
        "max(id) AS high",
    )
    present_ids = "filter(sequence(low, high), id -> getbit(bits, int(id & 63)) = 1)"
    adjacent_ids = (
        "arrays_zip(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids) - 1))"
    )
    gap_candidates = [
        bitmaps.where("bit_count(bits) <= high - low")
        .selectExpr("table_name", f"{present_ids} AS ids")
        .selectExpr("table_name", f"inline({adjacent_ids}) AS (before, after)")
    ]
    ranges = bitmaps
    for bits in _LEVEL_BITS:
        parent = f"shiftright(block, {bits})"
        prev_high = "lag(high) OVER (PARTITION BY table_name, parent ORDER BY block)"
        ranges = ranges.selectExpr(
            "table_name", f"{parent} AS parent", "block", "low", "high"
        )
        gap_candidates.append(
            ranges.selectExpr("table_name", f"{prev_high} AS before", "low AS after")
        )
        ranges = summarize(
            ranges,
            ["table_name", "parent AS block"],
            "min(low) AS low",
            "max(high) AS high",
        )
    return (
        union_all(gap_candidates)
        .where("before + 1 < after")
        .selectExpr(
            "table_name",
            "before + 1 AS gap_start",
            "after - 1 AS gap_end",
            "try_subtract(after - 1, before) AS n_missing",
        )
    )


def _aggregate_per_column(
    df: DataFrame, columns: list[tuple[str, str]], *agg_exprs: str
) -> DataFrame:
    """Aggregate ``df`` per table and column, using ``column_no`` as an index into ``columns``."""
    placeholders = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS column_no"
    )
    names = f"{typed_literal(columns, 'array<array<string>>')}[column_no]"
    return summarize(
        union_all([df, placeholders]), ["column_no"], *agg_exprs
    ).selectExpr(
        f"{names}[0] AS table_name",
        f"{names}[1] AS column_name",
        "* EXCEPT (column_no)",
    )


def _profile_value_expr(column: str, data_type: str) -> str:
    """Build a struct of a ``measure`` and a ``text`` digest to distinguish equal-length strings."""
    if data_type == "string":
        return f"(bigint(length({column})) AS measure, {text_digest(column)} AS text)"
    measure = (
        epoch_micros(column) if data_type == "timestamp_ntz" else f"bigint({column})"
    )
    return f"({measure} AS measure, binary(NULL) AS text)"
