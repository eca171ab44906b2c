"""Test that streaming output matches batch output across micro-batch boundaries and restarts."""

from __future__ import annotations

import bz2
import gzip
from collections import defaultdict

import pytest

from rowhouse.plain_sql import plain_sql
from rowhouse.plans.outcomes import summarize_dataset
from rowhouse.plans.release import release_dataset
from rowhouse.schemas import COMMENTS, DUMP_SCHEMAS, POST_HISTORY, POSTS, TAGS, VOTES
from rowhouse.sinks.dataset import Dataset
from rowhouse.sources.data_folder import DUMP_LINES, read_line_table, read_site_tables
from rowhouse.sources.text_files import stream_folder
from rowhouse.streaming import activity, loading
from rowhouse.streaming import queries as streams
from rowhouse.streaming.backfill import backfill
from rowhouse.streaming.upserts import UpsertTable
from tests.support.compare import assert_rows, run_sql
from tests.support.files import local
from tests.support.records import dump_file

JOBS = {
    streams.stream_post_state: (
        activity.track_post_state,
        [POST_HISTORY],
        lambda output: activity.post_state(output).read(),
    ),
    streams.stream_daily_votes: (
        activity.count_daily_votes,
        [VOTES],
        lambda output: activity.daily_votes(output).read(),
    ),
    streams.stream_early_comments: (
        activity.match_early_comments,
        [POSTS, COMMENTS],
        lambda output: activity.early_comments(output).read(),
    ),
    streams.stream_edit_sessions: (
        activity.collect_edit_sessions,
        [POST_HISTORY],
        activity.edit_sessions,
    ),
}


def with_lost_commit(start_job, output):
    """Wrap a job so each run simulates a crash before its last checkpoint commit, then restarts."""

    def run_and_restart(*inputs):
        query = start_job(*inputs, output)
        query.awaitTermination()
        for commit_file in local(output / "progress" / "commits").glob(
            f"*{query.lastProgress.batchId}*"
        ):
            commit_file.unlink()
        return start_job(*inputs, output)

    return run_and_restart


def error_counts(site) -> list[tuple]:
    line_ids = defaultdict(list)
    for schema in DUMP_SCHEMAS:
        for line in dump_file(site, schema).rejected:
            for reason, location in line.errors:
                line_ids[schema.name, reason, location or ""].append(line.line_id)
    return [(*key, len(ids), min(ids), max(ids)) for key, ids in line_ids.items()]


def test_streaming_ingest_matches_batch_load(spark, site):
    files = {schema.name: dump_file(site, schema) for schema in DUMP_SCHEMAS}
    expected = [
        (name, *map(len, (file.clean, file.latest, file.records, file.rejected)))
        for name, file in files.items()
    ]
    assert_rows(streams.stream_ingest_dump(spark, site), expected)


def test_streaming_error_counts_include_all_errors(spark, site):
    assert_rows(streams.stream_load_errors(spark, site), error_counts(site))


def test_errors_are_not_double_counted_after_lost_commit(spark, odd_site, folder):
    lines = read_line_table(spark, odd_site, DUMP_LINES)
    backfill(with_lost_commit(loading.count_errors, folder), [lines], deliveries=2)
    assert_rows(loading.error_counts(folder).read(), error_counts(odd_site))


def test_counts_errors_from_file_stream(spark, folder):
    (folder / "inbox" / "Tags.xml").write_bytes(b"<row />")
    loading.count_errors(
        stream_folder(spark, folder / "inbox"), folder
    ).awaitTermination()
    expected = [("Tags", "missing_required", "Id", 1, None, None)]
    assert_rows(loading.error_counts(folder).read(), expected)


def test_ingests_new_files_incrementally(spark, folder):
    dataset = Dataset(folder / "dataset")
    input_dir = folder / "inbox"
    input_files = {
        "Tags.xml": b'<row Id="1" />',
        "Tags.xml.gz": gzip.compress(b'<row Id="2" />'),
    }
    for index, (name, content) in enumerate(input_files.items()):
        (input_dir / str(index) / name).write_bytes(content)
        query = loading.ingest_stream(stream_folder(spark, input_dir), dataset)
        query.awaitTermination()
        assert query.lastProgress.numInputRows == 1
    assert_rows(dataset.read(TAGS).select("id"), [(1,), (2,)])

    files = release_dataset(dataset, folder / "release", ["Tags", "Votes"], [])
    contents = [bz2.decompress(file.read_bytes()) for file in files]
    assert contents == [b'{"Id":"1"}\n{"Id":"2"}\n', b""]


def test_hot_post_is_salted_across_state_partitions_within_one_week(spark, folder):
    timestamp_expr = "TIMESTAMP_NTZ '2020-01-01' AS creation_date"
    posts = spark.range(1, 2).selectExpr("id", timestamp_expr, "5L AS owner_user_id")
    comments = spark.range(0, 400, 1, 1).selectExpr(
        "id", timestamp_expr, "1L AS post_id"
    )
    hot_keys_per_run = [[], [1]]

    def start_job(*inputs):
        """Pass the hot key to the first run only, so the second must use the persisted value."""
        return activity.match_early_comments(
            *inputs, folder, busy_posts=hot_keys_per_run.pop()
        )

    backfill(start_job, [posts, comments], deliveries=2)
    matches = activity.early_comments(folder).read()
    partitions = {file.split("part-")[1][:5] for file in matches.inputFiles()}
    assert (
        matches.count() == 400 and len(partitions) > activity.DEFAULT_SALT_BUCKETS + 2
    )


def test_append_batch_is_idempotent(spark, odd_site, folder):
    dataset = Dataset(folder)
    file = dump_file(odd_site, COMMENTS)
    for _ in range(2):
        loading.append_batch(
            read_line_table(spark, odd_site, DUMP_LINES), 0, dataset, [COMMENTS]
        )
    summary = summarize_dataset(
        dataset, [COMMENTS], "n_loaded", "n_exported", "n_quarantined"
    )
    assert_rows(
        summary, [("Comments", len(file.clean), len(file.records), len(file.rejected))]
    )


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_recovers_from_failure_between_write_and_commit(spark, odd_site, folder, query):
    start_job, schemas, read_output = JOBS[query]
    tables = read_site_tables(spark, odd_site, *schemas)
    backfill(with_lost_commit(start_job, folder), tables, deliveries=2)
    assert_rows(read_output(folder), run_sql(odd_site, plain_sql(query)).fetchall())


def test_upsert_table_compaction_preserves_rows(spark, folder):
    table = UpsertTable(folder / "t", "id bigint, value int", ("id",), max_folders=2)
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.upsert(
            spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
                "id", f"{batch_id} value"
            ),
            batch_id,
        )
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
