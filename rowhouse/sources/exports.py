"""Read JSON files exported by this library."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowhouse.functions.json_rows import parse_exported_attributes
from rowhouse.functions.sql import identifier, is_one_of, quote
from rowhouse.storage.location import Location

# Exports compress 6-16x, so this much bzip2 input is enough work for one task.
BZIP2_BYTES_PER_TASK = 4 << 20


def read_objects(files: Sequence[Location]) -> DataFrame:
    """Read JSON Lines or JSON array files into ``file_name`` and an ``attrs`` map column.

    Arrays are written with one object per line, so they are also splittable. Each input may be a
    folder of part files.
    """
    spark = files[0].spark
    has_bzip2 = any(file.name.endswith(".bz2") for file in files)
    reader = _with_small_splits(spark).read if has_bzip2 else spark.read
    lines = reader.text([file.pattern for file in files])
    name_expr = "_metadata.file_name"
    if folder_names := [file.name for file in files if file.is_folder()]:
        folder_expr = "split_part(_metadata.file_path, '/', -2)"
        name_expr = (
            f"if({is_one_of(folder_expr, folder_names)}, {folder_expr}, {name_expr})"
        )
    attrs_expr = parse_exported_attributes(
        "if(startswith(value, ','), substr(value, 2), value)"
    )
    objects = lines.where("endswith(value, '}')")
    # A union uses its first DataFrame's session, while a scan keeps its own session's split size.
    empty_df = spark.read.schema("file_name string, attrs map<string,string>").parquet()
    return empty_df.union(
        objects.selectExpr(f"{name_expr} AS file_name", f"{attrs_expr} AS attrs")
    )


def text_columns(names: Iterable[str]) -> list[str]:
    """Build expressions that extract each name from ``attrs`` as a string, or null if missing."""
    return [f"attrs[{quote(name)}] AS {identifier(name)}" for name in names]


def _with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session to cap the split size for bzip2, since it cannot be set per read."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    cloned_session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        min(current_max_bytes, BZIP2_BYTES_PER_TASK),
    )
    return cloned_session
