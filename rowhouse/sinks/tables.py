"""Parquet tables that prevent rerun or restarted jobs from duplicating or overwriting data.

Rows are written to a staging directory and then renamed into place. This is atomic on filesystems
with atomic renames, and assumes a single writer per table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowhouse.storage.location import Location
from rowhouse.storage.workspace import staging

_BATCHES = "_batches"


class TableNotEmptyError(RuntimeError):
    """Raised when a write requires an empty table but the table already has rows."""


@dataclass(frozen=True)
class Table:
    """A directory of plain Parquet files, with one subdirectory per partition if partitioned."""

    location: Location
    schema: StructType | str
    partition_by: str | None = None

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all rows, or only those appended by ``batch``. A missing table reads as empty."""
        spark = self.location.spark
        reader = spark.read.schema(self.schema)
        if batch:
            reader = reader.option("pathGlobFilter", f"{batch}-part-*")
        return reader.parquet(
            *([self.location.pattern] if self.location.exists() else [])
        )

    def has_rows(self) -> bool:
        return bool(self.location.children()) and not self.read().isEmpty()

    def require_empty(self) -> None:
        self.finish_appends()
        if self.has_rows():
            raise TableNotEmptyError(f"{self.location} already has rows")

    def write_if_empty(self, df: DataFrame) -> Table:
        """Write ``df``, creating the table if needed. Raise if the table already has rows."""
        self.require_empty()
        if self.location.children():
            existing_df = self.location.spark.read.parquet(self.location.pattern)
            self._require_columns(df, existing_df.schema)
        if self.location.exists():
            self.append_once(df, self.next_batch_name())
        else:
            self._publish(df, self.location)
        return self

    def append_once(self, df: DataFrame, batch: str) -> bool:
        """Append ``df`` idempotently, keyed by batch name. Return True if the batch is new."""
        return append_files_once(self.location, batch, partial(self._publish, df))

    def finish_appends(self) -> None:
        """Complete any appends that were interrupted while moving their files."""
        for batch_dir in (self.location / _BATCHES).children():
            _move_files(batch_dir, self.location, batch_dir.name)

    def next_batch_name(self) -> str:
        return f"append{len((self.location / _BATCHES).children()):06d}"

    def _publish(self, df: DataFrame, target: Location) -> None:
        expected_schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        self._require_columns(df, expected_schema)
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", self.partition_by)
        with staging(self.location.parent) as staging_dir:
            output_dir = staging_dir / "rows"
            df.write.parquet(str(output_dir), partitionBy=self.partition_by)
            output_dir.move_to(target)

    def _require_columns(self, df: DataFrame, schema: StructType) -> None:
        """Enforce the schema, since Parquet accepts any columns and reads missing ones as null."""
        expected = schema.simpleString()
        actual = df.schema.simpleString()
        if expected != actual:
            raise ValueError(
                f"{self.location} has the columns {expected}, not {actual}"
            )


@dataclass(frozen=True)
class VersionedTable:
    """A table replaced in full on each write. Each version is a directory; reads use the latest."""

    location: Location
    schema: StructType | str

    def current(self) -> Table:
        versions = self.location.children()
        return Table(versions[-1] if versions else self._version(1), self.schema)

    def read(self) -> DataFrame:
        return self.current().read()

    def replace(self, df: DataFrame) -> Table:
        """Write the next version. Readers see the previous version until the write completes."""
        current = self.current()
        if current.location.exists():
            current = replace(
                current, location=self._version(int(current.location.name[1:]) + 1)
            )
        return current.write_if_empty(df)

    def _version(self, number: int) -> Location:
        return self.location / f"v{number:06d}"


def append_files_once(
    folder: Location, batch: str, publish: Callable[[Location], object]
) -> bool:
    """Append files to ``folder`` idempotently, keyed by batch name. Return True for a new batch.

    The batch is committed once ``publish`` has created ``_batches/<batch>``. Its files are then
    moved into ``folder``; if that is interrupted, a retry completes the move.
    """
    batch_dir = folder / _BATCHES / batch
    is_new = not batch_dir.exists()
    if is_new:
        publish(batch_dir)
    _move_files(batch_dir, folder, batch)
    return is_new


def _move_files(source: Location, target: Location, batch: str) -> None:
    for entry in source.children():
        if entry.is_folder():
            _move_files(entry, target / entry.name, batch)
        else:
            entry.move_to(target / f"{batch}-{entry.name}")
