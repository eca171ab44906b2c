"""Deduplication, upserts and slowly changing dimension (SCD) Type 2 merges.

Both sides are first reduced to one row per key, with partial aggregation before the shuffle, so
no single task receives every row of a hot key. The joins reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.sql import identifier
from rowhouse.operators.frames import summarize
from rowhouse.operators.skew import fits_broadcast
from rowhouse.storage.workspace import materialize


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` value for each key, dropping that column."""
    columns = [column for column in df.columns if column != order]
    latest_df = summarize(
        df, keys, f"max_by({_non_key_struct_expr(columns, *keys)}, {order}) AS latest"
    )
    return latest_df.selectExpr(*_unpack_exprs("latest", columns, *keys))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key of a stored table. Rows that share a key must be identical.

    Duplicates are detected from the key column alone. If the duplicate keys are few enough to
    broadcast, the string columns of the other rows are not shuffled.
    """
    if all(dtype != "string" for _, dtype in df.dtypes):
        return df.dropDuplicates([key])
    key_counts = summarize(df, [f"{key} AS _repeated"], "count(*) AS n")
    duplicate_keys = materialize(key_counts.where("n > 1").drop("n"))
    if not fits_broadcast(duplicate_keys):
        return df.dropDuplicates([key])
    join_condition = F.expr(f"{key} <=> _repeated")
    unique_df = df.join(F.broadcast(duplicate_keys), join_condition, "left_anti")
    duplicates_df = df.join(F.broadcast(duplicate_keys), join_condition, "left_semi")
    return unique_df.union(duplicates_df.dropDuplicates([key]))


def upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, returning one row per key with the ``action`` taken.

    Within each side, rows that share a key must be identical.
    """
    action_expr = """CASE
        WHEN before IS NULL THEN 'inserted'
        WHEN after IS NULL THEN 'kept'
        WHEN before = after THEN 'unchanged'
        ELSE 'updated' END"""
    joined_df = _pack_by_key(target_df, key, "before").join(
        _pack_by_key(
            source_df.select(*map(identifier, target_df.columns)), key, "after"
        ),
        key,
        "full",
    )
    merged_df = joined_df.selectExpr(
        key, "coalesce(after, before) AS merged", f"{action_expr} AS action"
    )
    return merged_df.selectExpr(
        *_unpack_exprs("merged", target_df.columns, key), "action"
    )


def find_new_rows(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Return source rows whose key is not in the target. Only the target's key column is read."""
    return source_df.join(target_df.select(key).distinct(), key, "left_anti")


def init_scd2(snapshot: DataFrame, key: str, as_of: date) -> DataFrame:
    """Create an SCD2 table: ``key, valid_from, valid_to, is_current`` and the tracked columns."""
    return _pack_by_key(snapshot, key, "tracked").selectExpr(
        key,
        f"DATE '{as_of}' valid_from",
        "date(NULL) valid_to",
        "true is_current",
        "tracked.*",
    )


def merge_scd2(
    history: DataFrame, snapshot: DataFrame, key: str, as_of: date
) -> DataFrame:
    """Merge a newer full snapshot into an SCD2 table.

    A current version is closed on ``as_of`` if its key was deleted or a tracked column changed. A
    version is opened on ``as_of`` for every new or changed key. Closed versions are not shuffled.
    """
    tracked_expr = _non_key_struct_expr(snapshot.columns, key)
    current_df = history.where("is_current").selectExpr(
        key, "valid_from", f"{tracked_expr} AS before"
    )
    joined_df = current_df.join(_pack_by_key(snapshot, key, "after"), key, "full")
    versions_expr = f"""inline(array(
        struct(valid_from, if(before <=> after, NULL, DATE '{as_of}') AS valid_to, before AS tracked),
        struct(DATE '{as_of}' AS valid_from, date(NULL) AS valid_to,
               if(before <=> after, NULL, after) AS tracked)))"""
    merged_df = (
        joined_df.selectExpr(key, versions_expr)
        .where("tracked IS NOT NULL")
        .selectExpr(
            key, "valid_from", "valid_to", "valid_to IS NULL AS is_current", "tracked.*"
        )
    )
    return merged_df.unionByName(history.where("NOT is_current"))


def _non_key_struct_expr(columns: list[str], *keys: str) -> str:
    return f"struct({', '.join(identifier(column) for column in columns if column not in keys)})"


def _pack_by_key(df: DataFrame, key: str, struct_col: str) -> DataFrame:
    return summarize(
        df, [key], f"first({_non_key_struct_expr(df.columns, key)}) AS {struct_col}"
    )


def _unpack_exprs(struct_col: str, columns: list[str], *keys: str) -> list[str]:
    return [
        column if column in keys else f"{struct_col}.{identifier(column)}"
        for column in columns
    ]
