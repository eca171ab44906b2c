"""Moderation status history of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowhouse.functions.sql import is_one_of, quote
from rowhouse.functions.times import epoch_micros
from rowhouse.lookups import STATUS_HISTORY_TYPES
from rowhouse.operators.ordered import with_neighbours
from rowhouse.storage.workspace import materialize

_EVENT_ORDER_COLUMNS = ["micros", "id"]


def build_status_periods(history: DataFrame) -> DataFrame:
    """Return one row per period in which a post was closed, deleted, locked or protected.

    A status is active after a start event and inactive after an end event. An event is therefore a
    state transition only if it differs from the previous one, and a period lasts until the next
    transition. Open periods have a null end. Events without a timestamp are ignored.
    """
    start_type_ids, end_type_ids = zip(*STATUS_HISTORY_TYPES.values())
    when_clauses = " ".join(
        f"WHEN {is_one_of('post_history_type_id', type_ids)} THEN {quote(status)}"
        for status, type_ids in STATUS_HISTORY_TYPES.items()
    )
    is_start = f"{is_one_of('post_history_type_id', start_type_ids)} AS is_start"
    events = (
        history.where(is_one_of("post_history_type_id", start_type_ids + end_type_ids))
        .where("creation_date IS NOT NULL")
        .selectExpr("*", f"CASE {when_clauses} END AS status")
        .selectExpr(
            "concat(status, post_id) AS subject",
            f"{epoch_micros('creation_date')} AS micros",
            "id",
            f"struct(id, post_id, status, creation_date, {is_start}) AS event",
        )
    )
    sequenced_events = with_neighbours(events, "subject", _EVENT_ORDER_COLUMNS, "event")
    transitions = sequenced_events.where(
        "event.is_start != coalesce(previous.is_start, false)"
    )
    transitions = materialize(transitions.select(events.columns))
    periods = with_neighbours(
        transitions, "subject", _EVENT_ORDER_COLUMNS, "event"
    ).where("event.is_start")
    return periods.selectExpr(
        "id AS start_history_id",
        "event.post_id",
        "event.status",
        "event.creation_date AS started_at",
        "next.id AS end_history_id",
        "next.creation_date AS ended_at",
    )
