"""Read a *data folder*: the Parquet tables that persist a site's data between jobs.

* ``dump_lines`` and ``export_lines`` store a raw dump and a JSONL release, one row per line, as
  ``line_id, file_name, line``. ``line_id`` is unique and increases monotonically within a file.
* ``site_posts``, ``site_votes`` and so on store a loaded dataset, with snake-case column names.
  Loading does not deduplicate lines, so rows that share an ``id`` are exact duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rowhouse.functions.sql import is_one_of, quote
from rowhouse.operators.formats import JSONL, XML, RecordFormat
from rowhouse.operators.frames import estimated_bytes
from rowhouse.schemas import DUMP_TABLES, TableSchema, snake_case
from rowhouse.sources.text_files import repartition_for_parsing

DUMP_LINES = "dump_lines"
EXPORT_LINES = "export_lines"
LINES_SCHEMA = "line_id bigint, file_name string, line string"


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/{name}.parquet")


def filter_table_lines(
    lines: DataFrame,
    tables: Iterable[str] = DUMP_TABLES,
    record_format: RecordFormat = XML,
) -> DataFrame:
    """Filter to lines from the given tables' files and add a ``table_name`` column."""
    table_name_expr = f"substring_index(file_name, {quote(record_format.extension)}, 1)"
    table_lines = lines.where(
        is_one_of("file_name", map(record_format.file_name, tables))
    )
    return table_lines.selectExpr("*", f"{table_name_expr} AS table_name")


def dump_lines(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = DUMP_TABLES
) -> DataFrame:
    return filter_table_lines(read_line_table(spark, data_dir, DUMP_LINES), tables, XML)


def read_dump_lines(
    spark: SparkSession, data_dir: str, *schemas: TableSchema
) -> DataFrame:
    """Read ``dump_lines`` for the given tables (default: all), repartitioning if needed.

    Each table's lines are clustered in about an eighth of the input splits, which in a small dump
    is too few to use every core.
    """
    tables = [schema.name for schema in schemas] or DUMP_TABLES
    lines = dump_lines(spark, data_dir, tables)
    estimated_splits = lines.rdd.getNumPartitions() * len(tables) / len(DUMP_TABLES)
    return repartition_for_parsing(lines, estimated_bytes(lines), estimated_splits)


def export_lines(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = DUMP_TABLES
) -> DataFrame:
    return filter_table_lines(
        read_line_table(spark, data_dir, EXPORT_LINES), tables, JSONL
    )


def site_table_name(schema: TableSchema) -> str:
    return f"site_{snake_case(schema.name)}"


def read_site_table(
    spark: SparkSession, data_dir: str, schema: TableSchema
) -> DataFrame:
    """Read one table of the loaded dataset. The explicit schema avoids a schema inference job."""
    path = f"{data_dir}/{site_table_name(schema)}.parquet"
    return spark.read.schema(schema.in_snake_case().ddl).parquet(path)


def read_site_tables(
    spark: SparkSession, data_dir: str, *schemas: TableSchema
) -> list[DataFrame]:
    return [read_site_table(spark, data_dir, schema) for schema in schemas]
