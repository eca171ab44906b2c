"""Tables maintained from streams of a site's revisions, votes, posts and comments."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowhouse.analytics.revisions import IS_DATED_CONTENT_EVENT, latest_field_aggregates
from rowhouse.functions.sql import total
from rowhouse.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_div,
)
from rowhouse.lookups import BOUNTY_START, DOWN_VOTE, FIELD_HISTORY_TYPES, UP_VOTE
from rowhouse.operators.frames import summarize
from rowhouse.operators.skew import (
    MAX_SALT_BUCKETS_PER_PARTITION,
    salt_bucket_count_expr,
)
from rowhouse.sinks.tables import Table
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import staging
from rowhouse.streaming.copies import deduplicate_stream
from rowhouse.streaming.runner import CATCH_UP, SHUFFLE_PARTITIONS, Runner, batch_name
from rowhouse.streaming.upserts import UpsertTable, consume

SESSION_GAP_MINUTES = 30

# Salt buckets for posts that are not known hot keys. Each adds one small state row per post.
DEFAULT_SALT_BUCKETS = 4


def post_state(output: Location) -> UpsertTable:
    """Return the table that ``track_post_state`` maintains under ``output``."""
    fields = (
        f"{field}_history_id bigint, {field} string" for field in FIELD_HISTORY_TYPES
    )
    return UpsertTable(
        output / "post_state", f"post_id bigint, {', '.join(fields)}", ("post_id",)
    )


def track_post_state(
    history: DataFrame, output: Location, runner: Runner = CATCH_UP
) -> StreamingQuery:
    """Upsert each post's latest title, body and tags, by event time rather than arrival order."""
    latest = summarize(
        history.where(IS_DATED_CONTENT_EVENT), ["post_id"], *latest_field_aggregates()
    )
    columns = ["post_id"]
    for field in FIELD_HISTORY_TYPES:
        columns += [f"{field}.id AS {field}_history_id", f"{field}.text AS {field}"]
    changes = latest.selectExpr(*columns)
    return runner.start(changes, post_state(output).upsert, output, "update")


def daily_votes(output: Location) -> UpsertTable:
    """Return the table that ``count_daily_votes`` maintains under ``output``."""
    columns = (
        "day date, n_votes bigint, n_up bigint, n_down bigint, bounty_total bigint"
    )
    return UpsertTable(output / "daily_votes", columns, ("day",))


def count_daily_votes(
    votes: DataFrame, output: Location, runner: Runner = CATCH_UP
) -> StreamingQuery:
    """Maintain daily vote totals, dropping duplicate votes no matter how late they arrive."""
    dated_votes = votes.where("creation_date IS NOT NULL").selectExpr(
        "id", "date(creation_date) AS day", "vote_type_id", "bounty_amount"
    )
    totals = summarize(
        deduplicate_stream(dated_votes),
        ["day"],
        "count(*) AS n_votes",
        f"count_if(vote_type_id = {UP_VOTE}) AS n_up",
        f"count_if(vote_type_id = {DOWN_VOTE}) AS n_down",
        f"{total(f'if(vote_type_id = {BOUNTY_START}, bounty_amount, 0)')} AS bounty_total",
    )
    return runner.start(totals, daily_votes(output).upsert, output, "update")


def early_comments(output: Location) -> Table:
    """Return the table that ``match_early_comments`` appends to under ``output``."""
    columns = "comment_id bigint, post_id bigint, owner_user_id bigint, delay_ms bigint"
    return Table(output / "early_comments", columns)


def match_early_comments(
    posts: DataFrame,
    comments: DataFrame,
    output: Location,
    runner: Runner = CATCH_UP,
    busy_posts: Iterable[int] = (),
) -> StreamingQuery:
    """Append each comment made within 24 hours of its post, regardless of which arrives first.

    The join key is post, week and salt bucket (the ``lane`` column). Each comment is hashed to one
    bucket, and its post is replicated to all of them. Hot keys in ``busy_posts`` get enough buckets
    to cover every state partition. Bucket counts are saved next to the checkpoint on the first run
    and stay fixed for the checkpoint's lifetime.
    """
    num_partitions = runner.state_partitions or posts.sparkSession.conf.get(
        SHUFFLE_PARTITIONS
    )
    initial_counts = dict.fromkeys(
        busy_posts, MAX_SALT_BUCKETS_PER_PARTITION * int(num_partitions)
    )
    bucket_counts = _load_or_init_salt_buckets(output / "lanes.json", initial_counts)

    def prepare_events(rows: DataFrame, extra_column: str) -> DataFrame:
        dated_rows = rows.where("creation_date IS NOT NULL")
        micros_expr = f"{epoch_micros('creation_date')} AS micros"
        return deduplicate_stream(
            dated_rows.selectExpr("id", extra_column, micros_expr)
        )

    def week_expr(micros_expr: str) -> str:
        return floor_div(micros_expr, 7 * MICROS_PER_DAY)

    window_weeks = (
        f"sequence({week_expr('micros')}, {week_expr(f'micros + {MICROS_PER_DAY}')})"
    )
    salted_posts = prepare_events(posts, "owner_user_id").selectExpr(
        "id AS post_id",
        "owner_user_id",
        "micros AS posted",
        f"explode({window_weeks}) AS week",
        f"explode(sequence(0, {salt_bucket_count_expr('id', bucket_counts, DEFAULT_SALT_BUCKETS)} - 1)) AS lane",
    )
    salted_comments = prepare_events(comments, "post_id").selectExpr(
        "id AS comment_id",
        "post_id",
        "micros",
        f"{week_expr('micros')} AS week",
        f"pmod(hash(id), {salt_bucket_count_expr('post_id', bucket_counts, DEFAULT_SALT_BUCKETS)}) AS lane",
    )
    matches = (
        salted_comments.join(salted_posts, ["post_id", "week", "lane"])
        .where(f"micros - posted BETWEEN 0 AND {MICROS_PER_DAY}")
        .selectExpr(
            "comment_id",
            "post_id",
            "owner_user_id",
            "(micros - posted) div 1000 delay_ms",
        )
    )
    append_matches = partial(_append, early_comments(output))
    return runner.start(matches, append_matches, output)


def edit_sessions(output: Location) -> DataFrame:
    """Sessionize the edits that ``collect_edit_sessions`` has stored under ``output`` so far.

    Time slots are no longer than the session gap, so session boundaries fall only between slots.
    A user has at most 48 slots per day, which bounds the window size regardless of edit volume.
    """
    post_edits = _edit_slots(output).read()
    slots = summarize(
        post_edits,
        ["user_id", "slot"],
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY slot)"
    continues_session = f"first_at <= lag(last_at) {user_window} + INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    sessions = slots.selectExpr(
        "*", f"if({continues_session}, NULL, first_at) AS opened_at"
    ).selectExpr("user_id", "slot", f"max(opened_at) {user_window} AS started_at")
    return summarize(
        post_edits.join(sessions, ["user_id", "slot"]),
        ["user_id", "started_at"],
        "max(last_at) AS ended_at",
        "sum(n_changes) AS n_changes",
        "count(DISTINCT post_id) AS n_posts",
    )


def collect_edit_sessions(
    history: DataFrame, output: Location, runner: Runner = CATCH_UP
) -> StreamingQuery:
    """Append edit aggregates per user, post and half-hour slot for ``edit_sessions`` to read.

    A late row can merge two sessions, so no session is ever final. Slot aggregates are append-only,
    so they are stored instead and sessions are derived from them at read time.
    """
    changes = history.where(f"{IS_DATED_CONTENT_EVENT} AND user_id IS NOT NULL")
    slot_expr = floor_div(
        epoch_micros("creation_date"), SESSION_GAP_MINUTES * MICROS_PER_MINUTE
    )

    def append_slots(batch_df: DataFrame, batch_id: int) -> None:
        slots = summarize(
            batch_df,
            ["user_id", f"{slot_expr} AS slot", "post_id"],
            "min(creation_date) AS first_at",
            "max(creation_date) AS last_at",
            "count(*) AS n_changes",
        )
        _append(_edit_slots(output), slots, batch_id)

    unique_changes = deduplicate_stream(
        changes.select("id", "user_id", "post_id", "creation_date")
    )
    return runner.start(unique_changes, append_slots, output)


def _load_or_init_salt_buckets(
    file: Location, initial_counts: dict[int, int]
) -> dict[int, int]:
    if not file.exists():
        with staging(file.parent) as staging_dir:
            (staging_dir / file.name).write_bytes(
                json.dumps([*initial_counts.items()]).encode()
            ).move_to(file)
    return dict(json.loads(file.read_bytes()))


def _edit_slots(output: Location) -> Table:
    columns = """user_id bigint, slot bigint, post_id bigint,
        first_at timestamp_ntz, last_at timestamp_ntz, n_changes bigint"""
    return Table(output / "edit_slots", columns)


def _append(table: Table, rows: DataFrame, batch_id: int) -> None:
    if not table.append_once(rows, batch_name(batch_id)):
        consume(rows)
