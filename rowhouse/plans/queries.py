"""Entry points that run the load, export and refresh jobs on a data folder.

Each query writes to a new folder under the cluster's shared folder, then reads back and returns
its output. For file-based jobs, the input files are unpacked from the data folder's line tables.
Pass ``in_parts=True`` if the shared folder's storage does not support file concatenation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowhouse.concurrency import run_concurrently
from rowhouse.functions.sql import identifier, quote, total
from rowhouse.lookups import LOOKUP_TABLES, lookup_schema
from rowhouse.operators.formats import JSONL
from rowhouse.operators.frames import (
    literal_frame,
    summarize,
    summarize_with_empty_groups,
    union_with_label,
)
from rowhouse.operators.merge import upsert, deduplicate_by_key
from rowhouse.operators.records import validate_lines, parse_clean_rows
from rowhouse.plans import (
    erasure,
    export,
    ingest,
    refresh,
    rejoining,
    release,
    replay,
    subset,
    verification,
)
from rowhouse.plans.load import Export, LoadResult, OnError, load_table, with_month
from rowhouse.plans.outcomes import summarize_dataset, lookup_usage, results_frame
from rowhouse.plans.unpacking import unpacked, unpacked_dump
from rowhouse.schemas import (
    BADGES,
    COMMENTS,
    DUMP_SCHEMAS,
    DUMP_TABLES,
    POST_HISTORY,
    POST_LINKS,
    POSTS,
    TAGS,
    USERS,
    VOTES,
    TableSchema,
)
from rowhouse.sinks.dataset import MONTH, Dataset
from rowhouse.sinks.tables import Table, TableNotEmptyError
from rowhouse.sinks.text_files import (
    unpack_files,
    write_json_arrays,
    write_jsonl_shards,
    write_single_file,
)
from rowhouse.sources import data_folder
from rowhouse.sources.data_folder import export_lines, read_dump_lines, read_site_table
from rowhouse.sources.exports import read_objects, text_columns
from rowhouse.sources.lookup_files import Lookup
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import new_folder, scratch_folder

LOADED_ON = date(2020, 6, 1)
DUMPED_ON = date(2021, 4, 6)

# Lookup name -> schema of the table that references its type ids.
SCHEMA_BY_LOOKUP = {
    "PostType": POSTS,
    "PostHistoryType": POST_HISTORY,
    "VoteType": VOTES,
}


def ingest_dump(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load the dump and lookups with ``OnError.FAIL``. Return each table's status and counts.

    A table with any error is marked ``failed`` and left empty, so consumers never unknowingly
    read partial data. The other tables still load.
    """
    dataset = Dataset.fresh(spark)
    with unpacked_dump(spark, data_dir) as dump_dir:
        results = ingest.ingest_dump(dump_dir, dataset, export=Export.of(in_parts))
    schemas = [*DUMP_SCHEMAS, *map(lookup_schema, LOOKUP_TABLES)]
    summary_df = summarize_dataset(dataset, schemas, "n_loaded")
    return summary_df.join(results_frame(dataset, results), "table_name").selectExpr(
        "table_name", "status", "n_errors", "n_loaded AS n_rows"
    )


def ingest_dump_quarantine(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load the dump's valid rows and quarantine the rest. Return row counts per table.

    Each row line is either loaded or quarantined, so the counts reconcile with the input.
    """
    dataset = Dataset.fresh(spark)
    results = _ingest_with_quarantine(
        data_dir, dataset, DUMP_TABLES, LOOKUP_TABLES, in_parts
    )
    metrics = ("n_loaded", "n_quarantined", "n_exported")
    summary_df = summarize_dataset(dataset, DUMP_SCHEMAS, *metrics)
    return summary_df.join(results_frame(dataset, results), "table_name").selectExpr(
        "table_name", "n_clean + n_rejected AS n_row_lines", *metrics
    )


def ingest_table(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema = USERS,
    in_parts: bool = False,
) -> DataFrame:
    """Load and export one file. Return non-null counts per attribute for the table and export.

    Export counts are higher when records were rejected or attributes are undeclared.
    """
    dataset = _ingest_single_table(spark, data_dir, schema, in_parts)
    name_exprs = (
        f"if({identifier(name)} IS NULL, NULL, {quote(name)})"
        for name in schema.columns
    )
    attributes_by_output = {
        "table": dataset.table(schema)
        .read()
        .selectExpr(f"explode(array({', '.join(name_exprs)}))"),
        "export": read_objects([dataset.export_file(schema.name)]).selectExpr(
            "explode(map_keys(attrs))"
        ),
    }
    return summarize(
        union_with_label(attributes_by_output, "output").where("col IS NOT NULL"),
        ["col AS attribute"],
        "count_if(output = 'table') AS n_in_table",
        "count_if(output = 'export') AS n_in_export",
    )


def ingest_badges(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load and export the badge awards, and return their table."""
    return _ingest_single_table(spark, data_dir, BADGES, in_parts).table(BADGES).read()


def ingest_comments(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load and export the comments, and return their table."""
    return (
        _ingest_single_table(spark, data_dir, COMMENTS, in_parts).table(COMMENTS).read()
    )


def ingest_post_history(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load and export the revisions with their full text, and return their table."""
    return (
        _ingest_single_table(spark, data_dir, POST_HISTORY, in_parts)
        .table(POST_HISTORY)
        .read()
    )


def ingest_post_links(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load and export the links between posts, and return their table."""
    return (
        _ingest_single_table(spark, data_dir, POST_LINKS, in_parts)
        .table(POST_LINKS)
        .read()
    )


def ingest_posts(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load and export the questions, answers and other posts, and return their table."""
    return _ingest_single_table(spark, data_dir, POSTS, in_parts).table(POSTS).read()


def ingest_tags(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load and export the tag list, and return its table."""
    return _ingest_single_table(spark, data_dir, TAGS, in_parts).table(TAGS).read()


def ingest_users(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load and export the user profiles, and return their table."""
    return _ingest_single_table(spark, data_dir, USERS, in_parts).table(USERS).read()


def ingest_votes(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load and export the votes, and return their table."""
    return _ingest_single_table(spark, data_dir, VOTES, in_parts).table(VOTES).read()


def ingest_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the revisions partitioned by month, and return statistics for each partition.

    This enables partition pruning in later queries. Undated rows go to the ``unknown`` partition.
    """
    dataset = Dataset.fresh(spark)
    load_table(
        read_dump_lines(spark, data_dir, POST_HISTORY),
        POST_HISTORY,
        dataset,
        on_error=OnError.QUARANTINE,
        export=Export.NONE,
        by_month_of="CreationDate",
    )
    return summarize(
        dataset.monthly_table(POST_HISTORY).read(),
        [MONTH],
        "count(*) AS n_rows",
        "count(DISTINCT PostId) AS n_posts",
        "min(Id) AS min_id",
        "max(Id) AS max_id",
        f"{total('octet_length(Text)')} AS text_bytes",
    )


def publish_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all lookups to one dataset, and count the loaded rows of each type."""
    dataset = Dataset.fresh(spark)
    usage_dfs = run_concurrently(
        spark,
        (partial(_lookup_usage, dataset, data_dir, name) for name in SCHEMA_BY_LOOKUP),
    )
    return union_with_label(dict(zip(SCHEMA_BY_LOOKUP, usage_dfs)))


def lookup_post_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the post type lookup, and count the loaded posts of each type."""
    return _lookup_usage(Dataset.fresh(spark), data_dir, "PostType")


def lookup_post_history_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the post history type lookup, and count the loaded revisions of each type."""
    return _lookup_usage(Dataset.fresh(spark), data_dir, "PostHistoryType")


def lookup_vote_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the vote type lookup, and count the loaded votes of each type."""
    return _lookup_usage(Dataset.fresh(spark), data_dir, "VoteType")


def load_jsonl_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comments from the JSONL release, and return their table.

    String values are cast using the same rules as dump attributes, and rejected rows are
    quarantined.
    """
    dataset = Dataset.fresh(spark)
    lines = export_lines(spark, data_dir, [COMMENTS.name])
    with unpacked(lines, expected=[JSONL.file_name(COMMENTS.name)]) as release_dir:
        ingest.restore_release(
            release_dir, dataset, tables=[COMMENTS.name], on_error=OnError.QUARANTINE
        )
    return dataset.table(COMMENTS).read()


def restore_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a dataset from the JSONL release. Return load and quarantine metrics per file.

    This produces typed tables when only the published files are available.
    """
    dataset = Dataset.fresh(spark)
    with unpacked(export_lines(spark, data_dir)) as release_dir:
        results = ingest.restore_release(
            release_dir, dataset, on_error=OnError.QUARANTINE
        )
    metrics = ("n_loaded", "n_quarantined", "n_ids", "n_values", "max_id")
    summary_df = summarize_dataset(dataset, DUMP_SCHEMAS, *metrics)
    return summary_df.join(results_frame(dataset, results), "table_name").selectExpr(
        "table_name", "n_clean + n_rejected AS n_row_lines", *metrics
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comments, replay the quarantine, and return the recovered rows.

    A rejected row is recoverable if all its errors are in optional or undeclared attributes.
    """
    dataset = Dataset.fresh(spark)
    lines = read_dump_lines(spark, data_dir, COMMENTS)
    load_table(
        lines, COMMENTS, dataset, on_error=OnError.QUARANTINE, export=Export.NONE
    )
    return replay.replay_quarantine(dataset, COMMENTS, Export.NONE)


def rejoin_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump, reassembling records split by stray line breaks, and return those records.

    A reassembled record that is not ``is_clean`` is quarantined like any other invalid record.
    """
    lines = data_folder.dump_lines(spark, data_dir)
    rejoined_df = rejoining.load_rejoined(
        lines, Dataset.fresh(spark), export=Export.NONE
    )
    return rejoined_df.selectExpr(
        "line_id", "last_line_id", "table_name", "line record", "is_clean"
    )


def write_table_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the votes to an absent table, to an empty table, and to the first table again.

    Returns one row per attempt: the first two are ``written`` and the third is ``refused``. This
    demonstrates the check that prevents a repeated load from duplicating or overwriting data.
    """
    votes = read_site_table(spark, data_dir, VOTES)
    tables_dir = new_folder(spark, "tables")
    absent_table = Table(tables_dir / "absent", votes.schema)
    empty_table = Table(tables_dir / "empty", votes.schema).write_if_empty(
        votes.where("false")
    )

    def try_write(table: Table) -> DataFrame:
        before_df = table.read()
        try:
            table.write_if_empty(votes)
            outcome = "written"
        except TableNotEmptyError:
            outcome = "refused"
        # A scan's file listing is fixed at planning time, so before_df does not see the write.
        combined_df = union_with_label(
            {"before": before_df, "after": table.read()}, "moment"
        )
        return combined_df.selectExpr(f"{quote(outcome)} AS outcome", "moment", "id")

    attempts = {
        "absent": try_write(absent_table),
        "empty": try_write(empty_table),
        "again": try_write(absent_table),
    }
    return summarize_with_empty_groups(
        union_with_label(attempts, "target"),
        "target",
        attempts,
        "if(count_if(outcome = 'refused') > 0, 'refused', 'written') AS outcome",
        "count_if(moment = 'before') AS rows_before",
        "count_if(moment = 'after') AS rows_after",
        "count(DISTINCT if(moment = 'after', id, NULL)) AS ids_after",
    )


def export_jsonl(
    spark: SparkSession, data_dir: str, num_shards: int = 0, in_parts: bool = False
) -> DataFrame:
    """Export the raw revisions as JSON Lines shards, and return the export.

    Sharding suits files too large for a single download. ``num_shards=0`` lets Spark choose.
    """
    write = partial(write_jsonl_shards, num_shards=num_shards, in_parts=in_parts)
    return _export_records(spark, data_dir, POST_HISTORY, write).drop("file_name")


def export_json_array(
    spark: SparkSession, data_dir: str, num_shards: int = 4, in_parts: bool = False
) -> DataFrame:
    """Export the raw comments as one JSON array per shard, and return the export.

    This is for consumers whose JSON parsers only accept complete documents.
    """
    write = partial(write_json_arrays, num_shards=num_shards, in_parts=in_parts)
    return _export_records(spark, data_dir, COMMENTS, write).drop("file_name")


def export_single_file(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Export the raw badge awards as the one file ``Badges.jsonl``, and return the export."""

    def write(json_df: DataFrame, prefix: Location) -> list[Location]:
        return [
            write_single_file(
                json_df, prefix.parent / JSONL.file_name(prefix.name), in_parts
            )
        ]

    return _export_records(spark, data_dir, BADGES, write)


def export_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded users in the release format, and return the export.

    Values are serialized as strings and nulls are omitted, so the export round-trips losslessly.
    """
    users = read_site_table(spark, data_dir, USERS)
    files = export.export_table(users, USERS, new_folder(spark, "export"))
    return read_objects(files).selectExpr(*text_columns(USERS.names))


def export_tag_subset(
    spark: SparkSession, data_dir: str, tag: str | None = None
) -> DataFrame:
    """Export the data for one tag, and return the row count and id range per table.

    ``tag`` defaults to the most used tag. The export is a small, self-contained dataset: the tag's
    threads, all related rows, and the users involved with their badges.
    """
    tables = {
        schema.name: read_site_table(spark, data_dir, schema)
        for schema in subset.SUBSET_SCHEMAS
    }
    tag = tag or subset.most_used_tag(tables[POSTS.name])
    shards_by_table = subset.export_tag_subset(tables, tag, new_folder(spark, "subset"))
    exported_df = read_objects(
        [file for shards in shards_by_table.values() for file in shards]
    )
    return summarize_with_empty_groups(
        exported_df.selectExpr(
            "split_part(file_name, '-', 1) table_name", "bigint(attrs['Id']) id"
        ),
        "table_name",
        shards_by_table,
        f"string({'NULL' if tag is None else quote(tag)}) AS tag",
        "count(id) AS n_rows",
        "min(id) AS min_id",
        "max(id) AS max_id",
    )


def build_release(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Build the eleven release files from the dump, and return their manifest.

    The manifest is computed from the compressed files, which also verifies that they are readable.
    """
    output_dir = new_folder(spark, "release")
    with unpacked_dump(spark, data_dir) as dump_dir:
        dirs = (dump_dir, output_dir / "files", output_dir / "quarantine")
        files = release.build_release(spark, *dirs, in_parts=in_parts)
    return release.record_manifest(files)


def compress_jsonl_bz2(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Compress each JSONL release file, and return checksums of the decompressed content.

    Lines are not parsed: blank and malformed lines are kept, and line order is preserved.
    """
    lines = data_folder.read_line_table(spark, data_dir, data_folder.EXPORT_LINES)
    jsonl_lines = lines.where(f"endswith(file_name, {quote(JSONL.extension)})")
    with scratch_folder(spark) as export_dir:
        unpack_files(jsonl_lines, export_dir, in_parts)
        files = release.compress_exports(
            spark, export_dir, new_folder(spark, "release"), in_parts
        )
    return release.checksum_manifest(spark, files)


def verify_release(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Load and export the dump, then reconcile the exports against the tables.

    ``n_unmatched`` is 0 if loading the published files reproduces the tables' rows exactly.
    """
    dataset = Dataset.fresh(spark)
    _ingest_with_quarantine(data_dir, dataset, DUMP_TABLES, (), in_parts)
    return verification.verify_release(
        dataset, dataset.export_folder, dataset.root / "unmatched"
    )


def release_updated_dataset(
    spark: SparkSession, data_dir: str, in_parts: bool = False
) -> DataFrame:
    """Append new dump rows to a copy of the tables, replay the quarantine, and build a release.

    Returns per-table counts of existing, appended and recovered rows, lines still in quarantine,
    and records and values in the release file.
    """
    dataset = Dataset.fresh(spark)
    Export.of(in_parts).require_possible(dataset)

    def update_table(schema: TableSchema) -> dict:
        existing_df = deduplicate_by_key(
            read_site_table(spark, data_dir, schema), "id"
        ).toDF(*schema.columns)
        n_old = dataset.table(schema).write_if_empty(existing_df).read().count()
        lines = read_dump_lines(spark, data_dir, schema)
        appended_df = refresh.append_lines(lines, schema, dataset, Export.NONE)
        recovered_df = replay.replay_quarantine(dataset, schema, Export.of(in_parts))
        counts = {
            "n_old": n_old,
            "n_appended": appended_df.count(),
            "n_recovered": recovered_df.count(),
        }
        return {"table_name": schema.name, **counts}

    update_counts = run_concurrently(
        spark, (partial(update_table, schema) for schema in DUMP_SCHEMAS)
    )
    files = release.release_dataset(
        dataset, dataset.root / "release", in_parts=in_parts
    )
    manifest_df = release.record_manifest(files).selectExpr(
        "split_part(file_name, '.', 1) AS table_name",
        "n_records AS n_released",
        "n_values",
    )
    counts_schema = (
        "table_name: string, n_old: bigint, n_appended: bigint, n_recovered: bigint"
    )
    return (
        literal_frame(spark, update_counts, counts_schema)
        .join(summarize_dataset(dataset, DUMP_SCHEMAS, "n_quarantined"), "table_name")
        .join(manifest_df, "table_name")
    )


def erase_users(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> DataFrame:
    """Copy the loaded tables with ``users`` erased. Return the action taken on each affected row.

    ``users`` defaults to closed accounts: loaded users who have no record in the dump.
    """
    tables = {
        schema: read_site_table(spark, data_dir, schema)
        for schema in erasure.USER_COLUMNS
    }
    if users is None:
        dump_df = validate_lines(read_dump_lines(spark, data_dir, USERS), USERS)
        users = (
            tables[USERS]
            .select("id")
            .subtract(dump_df.where("is_record").select("typed.Id"))
        )
    return erasure.erase_users(tables, users, Dataset.fresh(spark))


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump's posts into a copy of the loaded posts, and return the new table.

    Posts missing from the dump are kept. ``action`` records what happened to each post.
    """
    dataset = Dataset.fresh(spark)
    with _incoming_rows(spark, data_dir, POSTS, dataset) as posts:
        return dataset.save(
            "posts", upsert(read_site_table(spark, data_dir, POSTS), posts, "id")
        )


def append_new_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the dump's new revisions to a copy of the loaded history, and return them.

    History rows are immutable, so an update only needs to insert the missing ids.
    """
    dataset = Dataset.fresh(spark)
    history_table = dataset.table(POST_HISTORY.in_snake_case())
    history_table.write_if_empty(read_site_table(spark, data_dir, POST_HISTORY))
    with _incoming_rows(spark, data_dir, POST_HISTORY, dataset) as revisions:
        return refresh.append_missing(history_table, revisions)


def refresh_vote_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the loaded votes by month and refresh them from the dump.

    Only changed partitions are rewritten. Returns the action taken for each month.
    """
    dataset = Dataset.fresh(spark)
    votes_table = dataset.monthly_table(VOTES.in_snake_case())
    votes_table.write_if_empty(
        with_month(read_site_table(spark, data_dir, VOTES).distinct(), "creation_date")
    )
    dump_df = _read_dump_rows(spark, data_dir, VOTES)
    return refresh.refresh_months(
        votes_table, dump_df, "creation_date", dataset.superseded_folder
    )


def user_versions(
    spark: SparkSession,
    data_dir: str,
    loaded_on: date = LOADED_ON,
    dumped_on: date = DUMPED_ON,
) -> DataFrame:
    """Build an SCD Type 2 history of user profiles from the loaded table and the dump.

    Tracks name, location and reputation, with a validity period for each version. A dump contains
    only the current state, so this is the only record of earlier values.
    """
    history_dir = new_folder(spark, "user-versions")

    def apply_user_snapshot(users: DataFrame, snapshot_date: date) -> DataFrame:
        profiles = users.selectExpr(
            "id AS user_id", "display_name", "location", "reputation"
        )
        return refresh.apply_snapshot(history_dir, profiles, "user_id", snapshot_date)

    apply_user_snapshot(read_site_table(spark, data_dir, USERS), loaded_on)
    return apply_user_snapshot(_read_dump_rows(spark, data_dir, USERS), dumped_on)


def _ingest_with_quarantine(
    data_dir: str,
    dataset: Dataset,
    tables: Sequence[str],
    lookups: Sequence[str],
    in_parts: bool,
) -> list[LoadResult]:
    export_mode = Export.of(in_parts)
    export_mode.require_possible(dataset)
    with unpacked_dump(dataset.spark, data_dir, tables) as dump_dir:
        return ingest.ingest_dump(
            dump_dir,
            dataset,
            tables=tables,
            lookups=lookups,
            on_error=OnError.QUARANTINE,
            export=export_mode,
        )


def _ingest_single_table(
    spark: SparkSession, data_dir: str, schema: TableSchema, in_parts: bool
) -> Dataset:
    dataset = Dataset.fresh(spark)
    _ingest_with_quarantine(data_dir, dataset, [schema.name], (), in_parts)
    return dataset


def _lookup_usage(dataset: Dataset, data_dir: str, lookup: str) -> DataFrame:
    ingest.publish_lookup(Lookup.packaged(lookup), dataset)
    return lookup_usage(
        dataset,
        lookup,
        read_site_table(dataset.spark, data_dir, SCHEMA_BY_LOOKUP[lookup]),
    )


def _export_records(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    write: Callable[[DataFrame, Location], list[Location]],
) -> DataFrame:
    dataset = Dataset.fresh(spark)
    files = export.export_records(
        read_dump_lines(spark, data_dir, schema),
        lambda json_df: write(json_df, dataset.export_folder / schema.name),
        dataset.quarantine(schema.name),
    )
    columns = [
        "file_name",
        *text_columns(schema.names),
        "bigint(size(attrs)) AS n_keys",
    ]
    return read_objects(files).selectExpr(*columns)


def _incoming_rows(
    spark: SparkSession, data_dir: str, schema: TableSchema, dataset: Dataset
):
    return refresh.incoming_rows(
        read_dump_lines(spark, data_dir, schema), schema, dataset
    )


def _read_dump_rows(
    spark: SparkSession, data_dir: str, schema: TableSchema
) -> DataFrame:
    lines = read_dump_lines(spark, data_dir, schema)
    return refresh.latest_rows_by_id(parse_clean_rows(lines, schema, "line_id"))
