"""Configure and start streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowhouse.storage.location import Location

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# State is unbounded without a watermark, so store it on disk in RocksDB instead of on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a mounted file system, the default checkpoint file manager spawns several processes per rename.
_MOUNTED_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Runner:
    """Trigger and state partitioning settings for running a streaming query.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as "1 minute". ``state_partitions`` overrides the session's shuffle partition count. The
    count from the first run stays in effect for as long as the checkpoint is reused.
    """

    every: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output: Location,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` per batch and checkpoints under ``output``."""
        spark = stream_df.sparkSession
        defaults = _STATE_DEFAULTS | (_MOUNTED_DEFAULTS if output.mounted_path else {})
        settings = {
            key: defaults[key] for key in defaults if spark.conf.get(key, None) is None
        }
        if self.state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(self.state_partitions)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        with _QUERY_START_LOCK, _temporary_conf(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=str(output / "progress")
            )


CATCH_UP = Runner()


def batch_name(batch_id: int) -> str:
    return f"batch{batch_id:010d}"


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A streaming query copies it on startup."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
