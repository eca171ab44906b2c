"""Detect duplicate ids within a dump, and diff a dump against the loaded dataset by id.

Rows are hashed before the shuffle, so the shuffle size is a small fraction of the dump size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rowhouse.functions.fingerprints import row_hashes, value_hash
from rowhouse.functions.sql import typed_literal, identifier
from rowhouse.operators.frames import summarize, union_all, union_with_label
from rowhouse.schemas import TableSchema


def find_duplicate_ids(dump_tables: Mapping[TableSchema, DataFrame]) -> DataFrame:
    """Find ids shared by multiple valid records. ``n_variants`` is 1 for exact duplicates.

    ``dump_tables`` holds each table's valid rows with their ``line_id``.
    """
    hashed = {
        schema.name: df.selectExpr(
            "Id AS id", "line_id", *row_hashes(map(identifier, schema.columns))
        )
        for schema, df in dump_tables.items()
    }
    report = summarize(
        union_with_label(hashed),
        ["table_name", "id"],
        "count(*) AS n_records",
        "count(DISTINCT hash1, hash2) AS n_variants",
        "min(line_id) AS first_line_id",
        "max(line_id) AS last_line_id",
    )
    return report.where("n_records > 1")


def find_changed_rows(
    loaded_tables: Mapping[TableSchema, DataFrame],
    dump_tables: Mapping[TableSchema, DataFrame],
) -> DataFrame:
    """Find ids that are added, missing or changed in the dump, and list the changed columns.

    ``loaded_tables`` holds each table with its columns in schema order. ``dump_tables`` holds the
    valid rows with their ``line_id``; for duplicate ids, the highest ``line_id`` is used. Both
    sides of all tables are unioned and compared in a single aggregation, avoiding a join.
    """

    def hash_columns(schema: TableSchema) -> str:
        return f"array({', '.join(value_hash(identifier(name)) for name in schema.columns)})"

    def union_old_and_new(schema: TableSchema) -> DataFrame:
        old = (
            loaded_tables[schema]
            .toDF(*schema.columns)
            .selectExpr("Id AS id", f"{hash_columns(schema)} AS old")
        )
        new = dump_tables[schema].selectExpr(
            "Id AS id", "line_id", f"{hash_columns(schema)} AS new"
        )
        return union_all([old, new])

    # Arrays require a sort-based aggregation, which is fastest with the high-cardinality key first.
    paired = summarize(
        union_with_label(
            {schema.name: union_old_and_new(schema) for schema in loaded_tables}
        ),
        ["id", "table_name"],
        "any_value(old, true) AS old",
        "max_by(new, line_id) AS new",
    )
    column_names = typed_literal(
        {schema.name: schema.names for schema in loaded_tables},
        "map<string,array<string>>",
    )
    changed_cols = (
        f"filter({column_names}[table_name], (name, i) -> NOT old[i] <=> new[i])"
    )
    return paired.where("NOT old <=> new").selectExpr(
        "table_name",
        "id",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'missing'
            ELSE 'changed' END AS change""",
        f"if(old IS NULL OR new IS NULL, NULL, array_join({changed_cols}, ',')) AS changed_columns",
    )
