"""Build compressed release files and their manifests."""

from __future__ import annotations

import bz2
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowhouse.concurrency import run_concurrently
from rowhouse.functions.sql import quote, total
from rowhouse.lookups import LOOKUP_TABLES
from rowhouse.operators.formats import JSONL
from rowhouse.operators.frames import literal_frame, summarize, union_all
from rowhouse.operators.records import find_rejected_lines
from rowhouse.plans.export import export_records
from rowhouse.plans.verification import verify_release
from rowhouse.schemas import DUMP_TABLES
from rowhouse.sinks.bzip2 import compress_file, read_decompressed_lines
from rowhouse.sinks.dataset import QUARANTINE_SCHEMA, Dataset
from rowhouse.sinks.tables import VersionedTable
from rowhouse.sinks.text_files import write_single_file
from rowhouse.sources.exports import read_objects
from rowhouse.sources.lookup_files import Lookup, find_lookups
from rowhouse.sources.schema_files import find_schemas
from rowhouse.sources.text_files import read_lines, require_file
from rowhouse.storage.joining import join_files, require_joinable
from rowhouse.storage.location import AnyPath, Location
from rowhouse.storage.workspace import new_folder, scratch_folder, staging


def build_release(
    spark: SparkSession,
    input_dir: AnyPath,
    release_dir: AnyPath,
    quarantine_dir: AnyPath,
    tables: Sequence[str] = DUMP_TABLES,
    lookups: Sequence[str] = LOOKUP_TABLES,
    in_parts: bool = False,
    lookup_dir: AnyPath | None = None,
) -> list[Location]:
    """Convert a dump directly to one ``<Table>.jsonl.bz2`` per table and lookup.

    Records are compressed on write, so no intermediate uncompressed export is stored.
    With ``in_parts``, each table is a directory of part files, which suits object stores.
    """
    source, release, quarantine_root = (
        Location.of(spark, folder)
        for folder in (input_dir, release_dir, quarantine_dir)
    )
    source_files = {table: require_file(source, table) for table in tables}
    lookup_tables = find_lookups(spark, lookups, lookup_dir)
    targets = _prepare_release_targets(release, [*tables, *lookups], in_parts)
    if lookup_dir:
        _require_valid_lookups(spark, lookup_tables)

    def release_table(table: str) -> None:
        export_records(
            read_lines(source_files[table], table),
            partial(write_single_file, target=targets[table], in_parts=in_parts),
            VersionedTable(quarantine_root / table, QUARANTINE_SCHEMA),
        )

    run_concurrently(spark, (partial(release_table, table) for table in tables))
    for lookup in lookup_tables:
        _release_lookup(lookup, targets[lookup.name])
    return list(targets.values())


def release_dataset(
    dataset: Dataset,
    release_dir: AnyPath,
    tables: Sequence[str] = DUMP_TABLES,
    lookups: Sequence[str] = LOOKUP_TABLES,
    in_parts: bool = False,
    schema_dir: AnyPath | None = None,
) -> list[Location]:
    """Publish a stored dataset (loaded, streamed or updated) as ``<Table>.jsonl.bz2`` files.

    Nothing is published unless the exports round-trip to exactly the rows in the tables. Lookups
    missing from the dataset fall back to those bundled with the package.
    """
    spark = dataset.spark
    targets = _prepare_release_targets(
        Location.of(spark, release_dir), [*tables, *lookups], in_parts
    )
    missing_lookups = [
        name for name in lookups if not dataset.export_file(name).exists()
    ]
    if failed := [
        name for name in missing_lookups if dataset.quarantine(name).location.exists()
    ]:
        raise ValueError(
            f"the lookups {failed} failed to load; their quarantine tells why"
        )
    bundled_lookups = find_lookups(spark, missing_lookups)

    schemas = find_schemas(spark, tables, schema_dir)
    unmatched_dir = new_folder(spark, "unmatched")
    verify_release(dataset, dataset.export_folder, unmatched_dir, schemas)
    if unmatched_dir.exists():
        raise ValueError(
            f"the exports differ from the tables in the rows stored in {unmatched_dir}"
        )

    file_pairs = [
        (dataset.export_file(name), targets[name])
        for name in targets
        if name not in missing_lookups
    ]
    run_concurrently(
        spark, (partial(compress_file, *pair, in_parts) for pair in file_pairs)
    )
    for lookup in bundled_lookups:
        _release_lookup(lookup, targets[lookup.name])
    return list(targets.values())


def compress_exports(
    spark: SparkSession,
    export_dir: AnyPath,
    release_dir: AnyPath,
    in_parts: bool = False,
) -> list[Location]:
    """Compress each ``*.jsonl`` in ``export_dir`` to a ``*.jsonl.bz2``, preserving its exact bytes.

    An export may be a directory of part files. With ``in_parts``, each output is such a directory.
    """
    release = Location.of(spark, release_dir)
    compression_jobs = (
        partial(compress_file, entry, release / f"{entry.name}.bz2", in_parts)
        for entry in Location.of(spark, export_dir)
        .require_folder()
        .children(hidden=True)
        if entry.name.endswith(JSONL.extension)
    )
    return run_concurrently(spark, compression_jobs)


def record_manifest(files: Sequence[Location]) -> DataFrame:
    """Read back each release file and report record and value counts, value bytes and file size."""
    value_bytes = (
        "aggregate(map_values(attrs), 0L, (bytes, text) -> bytes + octet_length(text))"
    )
    size_exprs = ("size(attrs) AS n_keys", f"{value_bytes} AS bytes")
    return _summarize_files(
        files[0].spark,
        files,
        [read_objects(files).selectExpr("file_name", *size_exprs)],
        "count(n_keys) AS n_records",
        f"{total('n_keys')} AS n_values",
        f"{total('bytes')} AS value_bytes",
    )


def checksum_manifest(spark: SparkSession, files: Sequence[Location]) -> DataFrame:
    """Return the line count, uncompressed size and sum of line CRCs for each compressed file."""
    content_dfs = [
        read_decompressed_lines(f).selectExpr(f"{quote(f.name)} AS file_name", "*")
        for f in files
    ]
    return _summarize_files(
        spark,
        files,
        content_dfs or [literal_frame(spark, [], "value: string")],
        "count(value) AS n_lines",
        f"{total('octet_length(value) + 1L')} AS n_bytes",
        "try_sum(coalesce(crc32(binary(value)), 0)) AS line_crc_sum",
    )


def _prepare_release_targets(
    release: Location, names: Sequence[str], in_parts: bool
) -> dict[str, Location]:
    """Map each name to its release file, checking that every target can be written."""
    if not in_parts:
        require_joinable(release)
    targets = {name: release / f"{JSONL.file_name(name)}.bz2" for name in names}
    for target in targets.values():
        target.require_absent()
    return targets


def _require_valid_lookups(spark: SparkSession, lookups: Sequence[Lookup]) -> None:
    with scratch_folder(spark) as scratch:
        for lookup in lookups:
            lines = read_lines(
                (scratch / lookup.name).write_bytes(lookup.content), lookup.name
            )
            if rejected := find_rejected_lines(lines, [lookup.schema], JSONL).first():
                raise ValueError(
                    f"lookup {lookup.name} breaks its schema in {rejected.line}"
                )


def _release_lookup(lookup: Lookup, target: Location) -> None:
    with staging(target.parent) as staging_dir:
        join_files([bz2.compress(lookup.content)], staging_dir, target)


def _summarize_files(
    spark: SparkSession,
    files: Sequence[Location],
    content_dfs: Sequence[DataFrame],
    *agg_exprs: str,
) -> DataFrame:
    file_sizes = literal_frame(
        spark,
        ({"file_name": file.name, "size": file.size()} for file in files),
        "file_name: string, size: bigint",
    )
    combined = union_all([*content_dfs, file_sizes])
    return summarize(
        combined, ["file_name"], *agg_exprs, "max(size) AS compressed_bytes"
    )
