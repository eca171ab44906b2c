"""Entry points for running audits against a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowhouse.audits import attributes, dataset, identity, lines
from rowhouse.operators import records
from rowhouse.operators.formats import JSONL
from rowhouse.schemas import (
    COMMENTS,
    DUMP_SCHEMAS,
    DUMP_TABLES,
    POST_HISTORY,
    POSTS,
    USERS,
    VOTES,
    TableSchema,
)
from rowhouse.sources.data_folder import (
    DUMP_LINES,
    dump_lines,
    export_lines,
    read_dump_lines,
    read_site_table,
    site_table_name,
    read_site_tables,
)
from rowhouse.sources.text_files import read_folder
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import materialize, new_folder


def scan_dump_lines(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = DUMP_TABLES
) -> DataFrame:
    """Count the lines, row lines and row bytes in each dump file.

    Nothing is parsed, so this is a cheap way to plan a load and detect a truncated download.
    ``data_dir`` may also be a folder of ``<Table>.xml`` files.
    """
    return lines.count_lines(_read_lines_from_folder(spark, data_dir, tables))


def skipped_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dump lines that a load silently skips.

    Most are XML prologs and root tags. ``may_hold_row`` flags those that look like lost records.
    """
    return lines.find_skipped_lines(dump_lines(spark, data_dir))


def approx_record_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record size percentiles and the maximum record size for each dump file.

    Use these to estimate task memory requirements and export size.
    """
    return lines.compute_record_size_quantiles(dump_lines(spark, data_dir))


def filter_row_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines a load treats as records. See ``skipped_line_report`` for the rest."""
    return records.row_lines(dump_lines(spark, data_dir)).select(
        "line_id", "file_name", "line"
    )


def parse_row_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attribute of every post record as decoded text.

    No schema is applied, so undeclared attributes and invalid values are included.
    """
    parsed = records.parse_lines(read_dump_lines(spark, data_dir, POSTS))
    return records.explode_attributes(parsed, "line_id")


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast user records to the schema permissively and count the discarded values per record.

    Invalid values become null and undeclared attributes are dropped, whereas a load would reject
    the whole record.
    """
    validated = records.validate_lines(read_dump_lines(spark, data_dir, USERS), USERS)
    return validated.where("is_record").select(
        "line_id", "typed.*", "n_invalid", "n_unknown"
    )


def enforce_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dump's missing required values and the tables a load would reject as a result."""
    return attributes.missing_required(read_dump_lines(spark, data_dir))


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all errors that would prevent the dump files from loading.

    Returns one row per error, with its column and line, so all errors can be fixed in one pass.
    ``data_dir`` may also be a folder of ``<Table>.xml`` files.
    """
    return records.explode_errors(
        records.find_rejected_lines(
            _read_lines_from_folder(spark, data_dir), DUMP_SCHEMAS
        )
    )


def jsonl_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all errors that would prevent the JSONL release from loading."""
    rejected = records.find_rejected_lines(
        export_lines(spark, data_dir), DUMP_SCHEMAS, JSONL
    )
    return records.explode_errors(rejected)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dump's attributes with the declared schemas.

    Detects schema drift, such as an added or removed attribute, before it causes a load to fail.
    """
    return attributes.detect_schema_drift(read_dump_lines(spark, data_dir))


def infer_dump_schema(
    spark: SparkSession, data_dir: str, min_share: float = 0.95
) -> DataFrame:
    """Infer schemas from the dump, write one file per table and return the inferred fields."""
    fields = materialize(
        attributes.infer_fields(read_dump_lines(spark, data_dir), min_share)
    )
    attributes.write_schema_files(fields, new_folder(spark, "schemas"))
    return fields.drop("mean_position")


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values for each attribute in the dump.

    Cardinality near the record count suggests a key; low cardinality suggests a categorical column.
    """
    return attributes.estimate_attribute_cardinality(read_dump_lines(spark, data_dir))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the dump.

    One variant means harmless exact duplicates. Multiple variants mean conflicting records.
    """
    return identity.find_duplicate_ids(_read_dump_tables(spark, data_dir))


def dump_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that are added, changed or missing in the dump relative to the loaded dataset.

    Values are compared after casting, so formatting-only differences are ignored.
    """
    loaded_tables = {
        schema: read_site_table(spark, data_dir, schema) for schema in DUMP_SCHEMAS
    }
    return identity.find_changed_rows(loaded_tables, _read_dump_tables(spark, data_dir))


def dangling_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys to posts and users in the loaded dataset.

    Some are expected from deleted posts and users. A spike in the rate suggests an incomplete load.
    """
    return dataset.count_orphaned_foreign_keys(
        _read_loaded_tables(spark, data_dir, DUMP_SCHEMAS)
    )


def post_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counters on loaded posts that differ from their recomputed values.

    Either the counter is stale, or answers, comments or votes are missing from the load.
    """
    return dataset.find_stale_counters(
        *read_site_tables(spark, data_dir, POSTS, COMMENTS, VOTES)
    )


def post_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report titles and tags on loaded posts that differ from their latest history row."""
    return dataset.find_stale_fields(
        *read_site_tables(spark, data_dir, POSTS, POST_HISTORY)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the loaded dataset.

    Review the null counts, distinct counts and value ranges before signing off on a load.
    """
    return dataset.profile_columns(_read_loaded_tables(spark, data_dir, DUMP_SCHEMAS))


def id_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranges of missing ids in the four largest loaded tables.

    Short gaps are deleted rows. A long gap may mean that part of a file was lost.
    """
    return dataset.find_id_gaps(
        _read_loaded_tables(spark, data_dir, (POSTS, POST_HISTORY, COMMENTS, VOTES))
    )


def _read_dump_tables(
    spark: SparkSession, data_dir: str
) -> dict[TableSchema, DataFrame]:
    return {
        schema: records.parse_clean_rows(
            dump_lines(spark, data_dir, [schema.name]), schema, "line_id"
        )
        for schema in DUMP_SCHEMAS
    }


def _read_loaded_tables(
    spark: SparkSession, data_dir: str, schemas: Iterable[TableSchema]
) -> dict[str, DataFrame]:
    return {
        site_table_name(schema): read_site_table(spark, data_dir, schema)
        for schema in schemas
    }


def _read_lines_from_folder(
    spark: SparkSession, folder: str, tables: Sequence[str] = DUMP_TABLES
) -> DataFrame:
    """Read dump lines from the folder's Parquet line table, falling back to the raw dump files."""
    has_line_table = (Location.of(spark, folder) / f"{DUMP_LINES}.parquet").exists()
    return (dump_lines if has_line_table else read_folder)(spark, folder, tables)
