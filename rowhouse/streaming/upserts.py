"""A table with one row per key that supports streaming upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowhouse.operators.merge import latest_per_key
from rowhouse.sinks.tables import Table
from rowhouse.storage.location import Location
from rowhouse.streaming.runner import batch_name

_SNAPSHOT_SUFFIX = "-whole"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches write only changed rows, and reads return the latest per key.

    Write cost scales with the changes rather than the table size. After ``max_folders`` batches,
    the next one compacts the table into a full snapshot, and readers start from that snapshot.
    """

    location: Location
    schema: str
    keys: tuple[str, ...]
    max_folders: int = 100

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. A batch that was already written is executed but not rewritten."""
        name = batch_name(batch_id)
        live_folders = self._live_folders()
        if live_folders and live_folders[-1].name >= name:
            consume(updates_df)
            return
        df = updates_df.selectExpr("*", f"{batch_id}L AS batch_id")
        if len(live_folders) >= self.max_folders:
            merged_df = latest_per_key(
                self._scan(live_folders).unionByName(df), self.keys, "batch_id"
            )
            df = merged_df.selectExpr("*", f"{batch_id}L AS batch_id")
            name = name + _SNAPSHOT_SUFFIX
        Table(self.location / name, df.schema).write_if_empty(df)

    def read(self) -> DataFrame:
        return latest_per_key(self._scan(self._live_folders()), self.keys, "batch_id")

    def _scan(self, folders: list[Location]) -> DataFrame:
        reader = self.location.spark.read.schema(f"{self.schema}, batch_id bigint")
        return reader.parquet(*(folder.pattern for folder in folders))

    def _live_folders(self) -> list[Location]:
        folders = self.location.children()
        snapshot_indices = [
            index
            for index, folder in enumerate(folders)
            if folder.name.endswith(_SNAPSHOT_SUFFIX)
        ]
        return folders[max(snapshot_indices, default=0) :]


def consume(batch_df: DataFrame) -> None:
    """Write a batch to the no-op sink, since a stateful query only commits state when executed."""
    batch_df.write.format("noop").mode("append").save()
