"""Replay stored tables through a streaming job for backfills or test runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowhouse.concurrency import run_concurrently
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import scratch_folder

NUM_DELIVERIES = 3


def backfill(
    job: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Split the tables into ``deliveries`` batches and run ``job`` on each, one stream per table.

    Rows are assigned round-robin, so every batch spans the full time range. The job stops after
    each batch and restarts from its checkpoint, as it would under a scheduler.
    """
    spark = tables[0].sparkSession
    with scratch_folder(spark) as staging_dir:
        feeds = [staging_dir / f"feed-{index}" for index in range(len(tables))]
        writes = (
            partial(_write_deliveries, rows, feed, deliveries)
            for rows, feed in zip(tables, feeds)
        )
        run_concurrently(spark, writes)
        streams = [
            spark.readStream.schema(rows.schema).parquet(
                (feed / "inbox").make_folder().pattern, recursiveFileLookup=True
            )
            for rows, feed in zip(tables, feeds)
        ]
        for delivery in range(deliveries):
            for feed in feeds:
                if (partition_dir := feed / "parts" / f"delivery={delivery}").exists():
                    partition_dir.move_to(feed / "inbox" / f"delivery-{delivery}")
            job(*streams).awaitTermination()


def _write_deliveries(rows: DataFrame, feed: Location, deliveries: int) -> None:
    batched_df = rows.selectExpr(
        "*", f"monotonically_increasing_id() % {deliveries} AS delivery"
    )
    batched_df.write.partitionBy("delivery").parquet(str(feed / "parts"))
