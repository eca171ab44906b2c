"""Command-line interface for the jobs that ingest and publish a dump.

Any folder can be a URI on a file system that Spark supports. The exit status is 1 if a table fails
to load or a check fails, so a scheduler can halt the pipeline. Pass @FILE to read arguments from a
file, one per line.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from inspect import getmodule, signature

from pyspark.sql import DataFrame, SparkSession

from rowhouse.audits.attributes import infer_fields, write_schema_files
from rowhouse.lookups import LOOKUP_TABLES
from rowhouse.operators.frames import summarize
from rowhouse.operators.records import explode_errors, find_rejected_lines
from rowhouse.plans.ingest import ingest_dump, restore_release
from rowhouse.plans.load import FAILED, SKIPPED, Export, LoadResult, OnError
from rowhouse.plans.refresh import append_file, upsert_file
from rowhouse.plans.release import (
    build_release,
    compress_exports,
    record_manifest,
    release_dataset,
)
from rowhouse.plans.replay import replay_quarantine
from rowhouse.plans.verification import verify_release
from rowhouse.schemas import DUMP_TABLES
from rowhouse.sinks.dataset import Dataset
from rowhouse.sinks.tables import Table, TableNotEmptyError
from rowhouse.sources.schema_files import find_schemas
from rowhouse.sources.text_files import read_folder
from rowhouse.storage.location import Location

logger = logging.getLogger(__name__)

_QUERY_PACKAGES = ("plans", "audits", "analytics", "streaming", "models")
_MAX_DISPLAY_ROWS = 100


def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Load a dump and the lookups into typed tables and JSONL exports."""
    results = ingest_dump(
        args.input,
        _get_dataset(spark, args),
        tables=args.tables,
        lookups=args.lookups,
        schema_dir=args.schemas,
        lookup_dir=args.lookup_files,
        on_error=OnError(args.on_error),
        export=Export(args.export),
        resume=args.resume,
        job_name=args.job_name,
    )
    if args.register:
        _get_dataset(spark, args).register()
    return _report_results(_get_dataset(spark, args), results)


def check(spark: SparkSession, args: Namespace) -> bool:
    """Validate a dump without loading it, and save all validation errors."""
    schemas = find_schemas(spark, args.tables, args.schemas)
    errors_df = explode_errors(
        find_rejected_lines(read_folder(spark, args.input, args.tables), schemas)
    )
    saved_errors_df = (
        Table(Location.of(spark, args.output), errors_df.schema)
        .write_if_empty(errors_df)
        .read()
    )
    _show_errors(saved_errors_df)
    return saved_errors_df.isEmpty()


def errors(spark: SparkSession, args: Namespace) -> bool:
    """Show the validation errors for a dataset's quarantined lines."""
    _show_errors(_get_dataset(spark, args).errors(args.tables))
    return True


def infer(spark: SparkSession, args: Namespace) -> bool:
    """Infer a draft schema file for each table in a dump."""
    fields_df = infer_fields(
        read_folder(spark, args.input, args.tables), args.min_share
    )
    write_schema_files(fields_df, Location.of(spark, args.output))
    return True


def replay(spark: SparkSession, args: Namespace) -> bool:
    """Move quarantined records with recoverable errors into their tables."""
    for schema in find_schemas(spark, args.tables, args.schemas):
        recovered_df = replay_quarantine(
            _get_dataset(spark, args), schema, Export(args.export)
        )
        print(f"{schema.name}: recovered {recovered_df.count()} records")
    return True


def append(spark: SparkSession, args: Namespace) -> bool:
    """Append the new rows from a later dump to a dataset's tables."""
    for schema in find_schemas(spark, args.tables, args.schemas):
        appended_df = append_file(
            args.input, schema, _get_dataset(spark, args), Export(args.export)
        )
        print(f"{schema.name}: appended {appended_df.count()} rows")
    return True


def upsert(spark: SparkSession, args: Namespace) -> bool:
    """Merge a base dataset and a later dump into a new dataset, keeping rows deleted upstream."""
    base_dataset = Dataset.at(spark, args.datasets, args.base)
    for schema in find_schemas(spark, args.tables, args.schemas):
        merged_df = upsert_file(
            args.input,
            schema,
            base_dataset,
            _get_dataset(spark, args),
            Export(args.export),
        )
        print(f"{schema.name}: {merged_df.count()} rows")
    return True


def verify(spark: SparkSession, args: Namespace) -> bool:
    """Verify that a dataset's exports round-trip to the rows in its tables."""
    dataset = _get_dataset(spark, args)
    schemas = find_schemas(spark, args.tables, args.schemas)
    report_df = verify_release(
        dataset, args.exports or dataset.export_folder, args.unmatched, schemas
    )
    report_df.orderBy("table_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    return report_df.where("n_unmatched > 0").isEmpty()


def compress(spark: SparkSession, args: Namespace) -> bool:
    """Compress each JSONL file in an export folder to a bzip2 file."""
    files = compress_exports(spark, args.input, args.output, args.in_parts)
    if not files:
        raise FileNotFoundError(f"{args.input} has no JSONL file")
    print(*files, sep="\n")
    return True


def publish(spark: SparkSession, args: Namespace) -> bool:
    """Verify a stored dataset and export it as compressed JSONL release files."""
    files = release_dataset(
        _get_dataset(spark, args),
        args.output,
        args.tables,
        args.lookups,
        args.in_parts,
        args.schemas,
    )
    print(*files, sep="\n")
    return True


def release(spark: SparkSession, args: Namespace) -> bool:
    """Build compressed JSONL release files directly from a dump."""
    release_options = (args.tables, args.lookups, args.in_parts, args.lookup_files)
    files = build_release(
        spark, args.input, args.output, args.quarantine, *release_options
    )
    record_manifest(files).orderBy("file_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    return True


def restore(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild the typed tables from release files."""
    results = restore_release(
        args.input,
        _get_dataset(spark, args),
        tables=[*args.tables, *args.lookups],
        schema_dir=args.schemas,
        on_error=OnError(args.on_error),
    )
    if not results:
        raise FileNotFoundError(f"{args.input} has no file of these tables")
    return _report_results(_get_dataset(spark, args), results)


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a built-in query on a data folder and write the result as Parquet."""
    query_fn = _find_query(args.name)
    options = (
        {"in_parts": args.in_parts}
        if "in_parts" in signature(query_fn).parameters
        else {}
    )
    result_df = query_fn(spark, args.input, **options)
    Table(Location.of(spark, args.output), result_df.schema).write_if_empty(
        result_df
    ).read().show()
    return True


_OPTIONS = {
    "name": {"required": True, "help": "the query's name, such as tag_monthly_trends"},
    "input": {"required": True, "help": "the folder with the files to read"},
    "output": {"required": True, "help": "the folder to write to"},
    "datasets": {"required": True, "help": "the folder that holds the datasets"},
    "dataset": {"required": True, "help": "the dataset's name, such as 2021_04_06"},
    "base": {"required": True, "help": "the name of the older dataset"},
    "quarantine": {"required": True, "help": "the folder for malformed lines"},
    "unmatched": {"required": True, "help": "the folder for rows that do not pair off"},
    "exports": {"help": "a folder of exports other than the dataset's own"},
    "schemas": {
        "help": "a folder of <Table>.json files that replace the declared schemas"
    },
    "tables": {"nargs": "+", "default": DUMP_TABLES, "help": "by default all eight"},
    "lookups": {
        "nargs": "*",
        "default": LOOKUP_TABLES,
        "help": "by default the packaged three",
    },
    "lookup-files": {
        "help": "a folder with your own lookups, as <Name>.jsonl and <Name>.json"
    },
    "job-name": {
        "default": "ingest",
        "help": "what the labels of the Spark jobs start with",
    },
    "on-error": {
        "default": OnError.FAIL.value,
        "choices": [choice.value for choice in OnError],
    },
    "export": {
        "default": Export.FILE.value,
        "choices": [choice.value for choice in Export],
    },
    "in-parts": {
        "action": "store_true",
        "help": "leave each file as a folder of parts",
    },
    "resume": {"action": "store_true", "help": "finish a run that was stopped"},
    "register": {
        "action": "store_true",
        "help": "add the tables to the session's catalog",
    },
    "min-share": {
        "type": float,
        "default": 0.95,
        "help": "the share of values that must fit",
    },
}

_COMMANDS = {
    ingest: "input datasets dataset tables lookups schemas lookup-files on-error export resume"
    " register job-name",
    check: "input output tables schemas",
    errors: "datasets dataset tables",
    infer: "input output tables min-share",
    replay: "datasets dataset tables schemas export",
    append: "input datasets dataset tables schemas export",
    upsert: "input datasets dataset base tables schemas export",
    verify: "datasets dataset unmatched exports tables schemas",
    compress: "input output in-parts",
    publish: "datasets dataset output tables lookups schemas in-parts",
    release: "input output quarantine tables lookups lookup-files in-parts",
    restore: "input datasets dataset tables lookups schemas on-error",
    query: "name input output in-parts",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    builder = SparkSession.builder.appName(f"rowhouse {args.command.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        return 0 if args.command(spark, args) else 1
    except (OSError, TableNotEmptyError, ValueError) as exc:
        logger.error("%s", exc)
        return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rowhouse", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)
    for command, options in _COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for package in _QUERY_PACKAGES:
        module = import_module(f"rowhouse.{package}.queries")
        if getmodule(query_fn := getattr(module, name, None)) is module:
            return query_fn
    raise ValueError(f"there is no query named {name}")


def _get_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    return Dataset.at(spark, args.datasets, args.dataset)


def _report_results(dataset: Dataset, results: Sequence[LoadResult]) -> bool:
    for result in results:
        counts = f", {result.n_clean} clean and {result.n_rejected} rejected lines"
        print(
            f"{result.table_name}: {result.status}{'' if result.status == SKIPPED else counts}"
        )
    failed_tables = [result.table_name for result in results if result.status == FAILED]
    if failed_tables:
        _show_errors(dataset.errors(failed_tables))
    return not failed_tables


def _show_errors(errors_df: DataFrame) -> None:
    counts_df = summarize(
        errors_df, ["table_name", "reason", "location", "message"], "count(*) AS n"
    )
    counts_df.orderBy("n", ascending=False).show(_MAX_DISPLAY_ROWS, truncate=False)
