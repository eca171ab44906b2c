"""Resolve a table's schema by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from rowhouse.lookups import LOOKUP_TABLES, lookup_schema
from rowhouse.schemas import DUMP_SCHEMAS, TableSchema
from rowhouse.storage.location import AnyPath, Location

_DECLARED_SCHEMAS = {
    schema.name: schema
    for schema in (*DUMP_SCHEMAS, *map(lookup_schema, LOOKUP_TABLES))
}


def find_schemas(
    spark: SparkSession, tables: Iterable[str], schema_dir: AnyPath | None = None
) -> list[TableSchema]:
    """Load each schema from ``<Table>.json`` in ``schema_dir``, falling back to the declared one.

    Adding a table or column therefore requires only a schema file.
    """
    folder = Location.of(spark, schema_dir).require_folder() if schema_dir else None
    return [_find_schema(table, folder) for table in tables]


def _find_schema(table: str, folder: Location | None) -> TableSchema:
    if folder and (schema_file := folder / f"{table}.json").exists():
        return TableSchema.from_json(
            table, schema_file.read_bytes().decode("utf-8-sig")
        )
    if table not in _DECLARED_SCHEMAS:
        raise ValueError(
            f"table {table} has no declared schema and no file {table}.json"
        )
    return _DECLARED_SCHEMAS[table]
