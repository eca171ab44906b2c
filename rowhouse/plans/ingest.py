"""Load a full dump or release into a dataset."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from rowhouse.concurrency import labelled, run_concurrently
from rowhouse.lookups import LOOKUP_TABLES
from rowhouse.operators.formats import JSONL
from rowhouse.plans.load import (
    SKIPPED,
    Export,
    LoadFailedError,
    LoadResult,
    OnError,
    load_table,
)
from rowhouse.schemas import DUMP_TABLES, TableSchema
from rowhouse.sinks.dataset import Dataset
from rowhouse.sources.lookup_files import Lookup, find_lookups
from rowhouse.sources.schema_files import find_schemas
from rowhouse.sources.text_files import find_file, read_lines, require_file
from rowhouse.storage.location import AnyPath, Location
from rowhouse.storage.workspace import staging

logger = logging.getLogger(__name__)


def ingest_dump(
    input_dir: AnyPath,
    dataset: Dataset,
    *,
    tables: Sequence[str] = DUMP_TABLES,
    lookups: Sequence[str] = LOOKUP_TABLES,
    schema_dir: AnyPath | None = None,
    lookup_dir: AnyPath | None = None,
    on_error: OnError = OnError.FAIL,
    export: Export = Export.FILE,
    resume: bool = False,
    job_name: str = "ingest",
) -> list[LoadResult]:
    """Load each ``<Table>.xml`` in ``input_dir`` and the lookups. Return one result per table.

    Before writing, checks that all input files exist and all target tables are empty. Tables load
    concurrently and each load is atomic: a failed table does not stop the others, and its errors
    are recorded in its quarantine. Each table's Spark jobs are labelled ``<job_name>-<table>``.

    ``resume`` continues an interrupted run based only on the stored outputs: tables whose export
    exists are skipped, and the rest are completed.
    """
    spark = dataset.spark
    source = Location.of(spark, input_dir)
    schemas = find_schemas(spark, tables, schema_dir)
    files = {schema.name: require_file(source, schema.name) for schema in schemas}
    lookup_defs = find_lookups(spark, lookups, lookup_dir)
    Export(export).require_possible(dataset)
    if not resume:
        _require_empty(dataset, [*schemas, *(lookup.schema for lookup in lookup_defs)])

    def load_file(schema: TableSchema) -> LoadResult:
        lines = read_lines(files[schema.name], schema.name)
        return load_table(
            lines, schema, dataset, on_error=on_error, export=export, resume=resume
        )

    def load_or_skip(table: str, load_fn: Callable[[], LoadResult]) -> LoadResult:
        if resume and dataset.export_file(table).exists():
            return LoadResult(table, SKIPPED)
        with labelled(spark, f"{job_name}-{table.lower()}"):
            return _load_or_report_failure(load_fn)

    loaders = {schema.name: partial(load_file, schema) for schema in schemas}
    loaders |= {
        lookup.name: partial(publish_lookup, lookup, dataset, resume)
        for lookup in lookup_defs
    }
    return run_concurrently(
        spark, (partial(load_or_skip, *item) for item in loaders.items())
    )


def publish_lookup(
    lookup: Lookup, dataset: Dataset, resume: bool = False
) -> LoadResult:
    """Write a lookup to the export folder and load its table from the same file."""
    export_file = dataset.export_file(lookup.name)
    with staging(dataset.root) as staging_dir:
        staged_file = (staging_dir / export_file.name).write_bytes(lookup.content)
        result = load_table(
            read_lines(staged_file, lookup.name),
            lookup.schema,
            dataset,
            record_format=JSONL,
            export=Export.NONE,
            resume=resume,
        )
        staged_file.move_to(export_file)
    return result


def restore_release(
    release_dir: AnyPath,
    dataset: Dataset,
    *,
    tables: Sequence[str] = DUMP_TABLES + LOOKUP_TABLES,
    schema_dir: AnyPath | None = None,
    on_error: OnError = OnError.FAIL,
) -> list[LoadResult]:
    """Rebuild the typed tables from the ``<Table>.jsonl[.bz2]`` files present in a release."""
    spark = dataset.spark
    source = Location.of(spark, release_dir).require_folder()
    files = {
        table: file for table in tables if (file := find_file(source, table, JSONL))
    }
    schemas = find_schemas(spark, files, schema_dir)
    _require_empty(dataset, schemas)

    def load_file(schema: TableSchema) -> LoadResult:
        lines = read_lines(files[schema.name], schema.name)
        options = {"record_format": JSONL, "on_error": on_error, "export": Export.NONE}
        return _load_or_report_failure(
            partial(load_table, lines, schema, dataset, **options)
        )

    return run_concurrently(spark, (partial(load_file, schema) for schema in schemas))


def _require_empty(dataset: Dataset, schemas: Iterable[TableSchema]) -> None:
    for schema in schemas:
        dataset.table(schema).require_empty()


def _load_or_report_failure(load_fn: Callable[[], LoadResult]) -> LoadResult:
    try:
        return load_fn()
    except LoadFailedError as exc:
        logger.warning("%s", exc)
        return exc.result
