"""Erase closed user accounts from a dataset before it is republished."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.concurrency import run_concurrently
from rowhouse.functions.sql import count_non_null
from rowhouse.operators.frames import union_all, union_with_label
from rowhouse.operators.skew import lookup_join
from rowhouse.schemas import (
    BADGES,
    COMMENTS,
    POST_HISTORY,
    POSTS,
    USERS,
    VOTES,
    TableSchema,
)
from rowhouse.sinks.dataset import Dataset
from rowhouse.sources.data_folder import site_table_name
from rowhouse.storage.workspace import materialize

# For each table, maps every user ID column to the display name columns for the same user.
USER_COLUMNS = {
    USERS: {"id": []},
    BADGES: {"user_id": []},
    POSTS: {
        "owner_user_id": ["owner_display_name"],
        "last_editor_user_id": ["last_editor_display_name"],
    },
    COMMENTS: {"user_id": ["user_display_name"]},
    POST_HISTORY: {"user_id": ["user_display_name"]},
    VOTES: {"user_id": []},
}

# Rows in these tables describe the user and are deleted. Elsewhere, only user columns are nulled.
_PERSONAL_SCHEMAS = (USERS, BADGES)


def erase_users(
    tables: Mapping[TableSchema, DataFrame], user_ids: DataFrame, output: Dataset
) -> DataFrame:
    """Write the tables to ``output``, erasing the users listed in the single-column ``user_ids``.

    Profiles and badges are deleted. Contributions are kept with the author's ID and name set to
    null; free text is not searched. Returns ``table_name, id, action, n_cleared`` once per affected
    row ID, after verifying that no written table contains an erased user ID.
    """
    erased_ids = materialize(user_ids.toDF("user").dropna().distinct())

    def erase_and_write(schema: TableSchema) -> DataFrame:
        redacted_df, changes = _erase(tables[schema], schema, erased_ids)
        output.table(schema).write_if_empty(redacted_df.toDF(*schema.columns))
        return changes

    changes = run_concurrently(
        output.spark, (partial(erase_and_write, schema) for schema in tables)
    )
    remaining_ids = union_all(
        output.read(schema).selectExpr(
            f"explode(array({', '.join(USER_COLUMNS[schema])})) AS user"
        )
        for schema in tables
    )
    if not remaining_ids.distinct().join(erased_ids, "user", "left_semi").isEmpty():
        raise RuntimeError(f"{output.root} still holds an erased user")
    return union_with_label(dict(zip(map(site_table_name, tables), changes))).distinct()


def _erase(
    df: DataFrame, schema: TableSchema, erased_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the redacted table and an audit log of the changed rows."""
    user_cols, flagged_df = USER_COLUMNS[schema], df
    for id_col in user_cols:
        flags = erased_ids.selectExpr(f"user AS {id_col}", f"true AS erase_{id_col}")
        flagged_df = lookup_join(flagged_df, flags, id_col, "left", key_sample=df)
    is_affected = (
        f"coalesce({', '.join(f'erase_{id_col}' for id_col in user_cols)}, false)"
    )
    affected_df = flagged_df.where(is_affected)
    if schema in _PERSONAL_SCHEMAS:
        changes = affected_df.selectExpr(
            "id", "'deleted' AS action", "bigint(NULL) AS n_cleared"
        )
        return flagged_df.where(f"NOT {is_affected}").select(df.columns), changes

    flag_by_col = {
        column: f"erase_{id_col}"
        for id_col in user_cols
        for column in (id_col, *user_cols[id_col])
    }
    n_cleared = count_non_null(
        f"if({flag}, {column}, NULL)" for column, flag in flag_by_col.items()
    )
    changes = affected_df.selectExpr(
        "id", "'cleared' AS action", f"bigint({n_cleared}) AS n_cleared"
    )
    redacted_cols = {
        column: F.expr(f"if({flag}, NULL, {column})")
        for column, flag in flag_by_col.items()
    }
    return flagged_df.withColumns(redacted_cols).select(df.columns), changes
