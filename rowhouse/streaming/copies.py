"""Deduplicate a stream, regardless of how many duplicates there are or how late they arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key: str = "id") -> DataFrame:
    """Return the first row for each key. Rows that share a key must be exact duplicates.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds its key's state,
    and Spark does not allow an aggregation before it. To limit skew, each Arrow batch is first
    deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
