"""Streaming jobs backfilled from a data directory. Each returns its final output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowhouse.operators.frames import estimated_bytes
from rowhouse.operators.skew import Salting
from rowhouse.plans.outcomes import summarize_dataset
from rowhouse.schemas import (
    COMMENTS,
    DUMP_SCHEMAS,
    POST_HISTORY,
    POSTS,
    VOTES,
    TableSchema,
)
from rowhouse.sinks.dataset import Dataset
from rowhouse.sources.data_folder import DUMP_LINES, read_line_table, read_site_table
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import new_folder
from rowhouse.streaming import activity, loading
from rowhouse.streaming.backfill import backfill
from rowhouse.streaming.runner import SHUFFLE_PARTITIONS, Runner

# Target range for the on-disk input size per state partition.
_MIN_BYTES_PER_PARTITION = 128 << 10
_MAX_BYTES_PER_PARTITION = 512 << 20


def stream_ingest_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump incrementally and return the final output counts for each table.

    The job is restarted between chunks and produces the same rows as a batch load.
    """
    dataset = Dataset.fresh(spark)
    lines = read_line_table(spark, data_dir, DUMP_LINES)
    backfill(partial(loading.ingest_stream, dataset=dataset), [lines])
    metrics = ("n_loaded", "n_ids", "n_exported", "n_quarantined")
    return summarize_dataset(dataset, DUMP_SCHEMAS, *metrics)


def stream_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count load errors by table, reason and attribute as the dump arrives.

    This surfaces corrupt files and format changes before the entire dump has arrived.
    """
    output = _run_backfill(
        loading.count_errors, read_line_table(spark, data_dir, DUMP_LINES)
    )
    return loading.error_counts(output).read()


def stream_post_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's current title, body and tags from the revision stream."""
    history = _read_events(
        spark, data_dir, POST_HISTORY, "post_history_type_id", "post_id", "text"
    )
    return activity.post_state(_run_backfill(activity.track_post_state, history)).read()


def stream_daily_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vote totals from a stream with late and duplicate events."""
    votes = _read_events(spark, data_dir, VOTES, "vote_type_id", "bounty_amount")
    return activity.daily_votes(_run_backfill(activity.count_daily_votes, votes)).read()


def stream_early_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments made within a day of their post, using a stream-stream join."""
    posts = _read_events(spark, data_dir, POSTS, "owner_user_id")
    comments = _read_events(spark, data_dir, COMMENTS, "post_id")
    hot_posts = Salting.measure(comments, "post_id").lanes
    job = partial(activity.match_early_comments, busy_posts=hot_posts)
    return activity.early_comments(_run_backfill(job, posts, comments)).read()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's writing and editing activity from the revision stream."""
    history = _read_events(
        spark, data_dir, POST_HISTORY, "post_history_type_id", "post_id", "user_id"
    )
    return activity.edit_sessions(
        _run_backfill(activity.collect_edit_sessions, history)
    )


def _read_events(
    spark: SparkSession, data_dir: str, schema: TableSchema, *columns: str
) -> DataFrame:
    """Read only the columns the job needs, since a backfill copies its input."""
    return read_site_table(spark, data_dir, schema).select(
        "id", "creation_date", *columns
    )


def _run_backfill(job: Callable[..., StreamingQuery], *tables: DataFrame) -> Location:
    spark = tables[0].sparkSession
    output = new_folder(spark, "stream")
    runner = Runner(
        state_partitions=_state_partitions(spark, sum(map(estimated_bytes, tables)))
    )
    backfill(partial(job, output=output, runner=runner), tables)
    return output


def _state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Choose a state partition count. AQE cannot coalesce these, so small inputs get fewer."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, input_bytes // _MIN_BYTES_PER_PARTITION
    )
    n_partitions = max(1, parallelism, input_bytes // _MAX_BYTES_PER_PARTITION)
    return min(n_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))
