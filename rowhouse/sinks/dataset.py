"""Storage layout for the outputs of a load."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowhouse.functions.errors import ERRORS_TYPE
from rowhouse.functions.sql import identifier, quote
from rowhouse.operators.formats import JSONL
from rowhouse.operators.frames import union_all
from rowhouse.operators.records import explode_errors
from rowhouse.schemas import TableSchema, snake_case
from rowhouse.sinks.tables import Table, VersionedTable
from rowhouse.storage.location import AnyPath, Location
from rowhouse.storage.workspace import archive_superseded, new_folder

MONTH = "month"

QUARANTINE_COLUMNS = ("table_name", "file_name", "line", "errors")
QUARANTINE_SCHEMA = (
    f"table_name string, file_name string, line string, errors {ERRORS_TYPE}"
)
_NUMBERED_QUARANTINE_SCHEMA = f"{QUARANTINE_SCHEMA}, line_id bigint"


@dataclass(frozen=True)
class Dataset:
    """A set of tables under one root directory, usually named after the dump date::

    tables/<Table>/          typed rows, as Parquet
    export/<Table>.jsonl     raw records, with all values as strings
    quarantine/<Table>/      rejected lines, unchanged, with their errors
    updates/<Table>/<dump>/  rejected lines from each later dump used to update the table
    superseded/<time>/       archived outputs replaced by a later job; never read
    """

    root: Location

    @classmethod
    def at(cls, spark: SparkSession, output_dir: AnyPath, name: str) -> Dataset:
        return cls(Location.of(spark, output_dir) / name)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Dataset:
        """Return a new dataset in the cluster's shared directory."""
        return cls(new_folder(spark, "dataset"))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def tables_folder(self) -> Location:
        return self.root / "tables"

    @property
    def export_folder(self) -> Location:
        return self.root / "export"

    @property
    def superseded_folder(self) -> Location:
        return self.root / "superseded"

    def table(self, schema: TableSchema) -> Table:
        return Table(self.tables_folder / schema.name, schema.ddl)

    def loaded_table(self, schema: TableSchema) -> Table:
        """Return an existing table to append to. Raises rather than treat a failed or missing load
        as an empty table, or allow unpartitioned files in a table partitioned by month.
        """
        table = self._stored_table(schema)
        if any(
            entry.name.startswith(f"{MONTH}=") for entry in table.location.children()
        ):
            raise ValueError(
                f"{table.location} is stored by month; refresh it by month"
            )
        return table

    def read(self, schema: TableSchema) -> DataFrame:
        """Read a table with the snake-case column names that audits and reports expect."""
        df = self._stored_table(schema).read().select(*map(identifier, schema.columns))
        return df.toDF(*map(snake_case, schema.columns))

    def monthly_table(self, schema: TableSchema) -> Table:
        """Return a table partitioned by ``month`` to enable partition pruning."""
        return Table(
            self.tables_folder / schema.name, f"{schema.ddl}, {MONTH} string", MONTH
        )

    def export_file(self, table: str) -> Location:
        return self.export_folder / JSONL.file_name(table)

    def withdraw_export(self, table: str) -> None:
        """Archive the table's export, if any.

        Call this before modifying the table so that an interrupted job leaves no stale export.
        """
        if (export := self.export_file(table)).exists():
            archive_superseded(export, self.superseded_folder)

    def quarantine(self, table: str) -> VersionedTable:
        """Return the quarantine for the table's initial load."""
        return VersionedTable(self.root / "quarantine" / table, QUARANTINE_SCHEMA)

    def update_quarantine(self, table: str, dump: str) -> VersionedTable:
        """Return a later dump's quarantine, with line IDs. Directories are numbered by arrival."""
        folder = self.root / "updates" / table
        locations_by_dump = {
            entry.name.partition("-")[2]: entry for entry in folder.children()
        }
        location = locations_by_dump.get(
            dump, folder / f"{len(locations_by_dump) + 1:06d}-{dump}"
        )
        return VersionedTable(location, _NUMBERED_QUARANTINE_SCHEMA)

    def quarantines(self, table: str) -> list[VersionedTable]:
        """Return the quarantines for the table's initial load and all updates, oldest first."""
        updates = (self.root / "updates" / table).children()
        update_quarantines = (
            VersionedTable(update, _NUMBERED_QUARANTINE_SCHEMA) for update in updates
        )
        return [self.quarantine(table), *update_quarantines]

    def errors(self, tables: Iterable[str]) -> DataFrame:
        """Return one row per validation error in the quarantines of the given tables."""
        quarantine_dfs = (q.read() for table in tables for q in self.quarantines(table))
        return explode_errors(union_all(quarantine_dfs))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a derived DataFrame as a table in the dataset and read it back."""
        return Table(self.tables_folder / name, df.schema).write_if_empty(df).read()

    def register(self) -> None:
        """Register the stored tables in the Spark catalog, in a database named after the dataset."""
        database = identifier(self.root.name)
        folder = quote(str(self.tables_folder))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {folder}")
        for table in self.tables_folder.children():
            name = f"{database}.{identifier(table.name)}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {quote(str(table))}"
            )
            if any(
                column.isPartition for column in self.spark.catalog.listColumns(name)
            ):
                self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(name)

    def _stored_table(self, schema: TableSchema) -> Table:
        table = self.table(schema)
        if not table.location.exists():
            raise FileNotFoundError(f"{self.root} has no table {schema.name}")
        return table
