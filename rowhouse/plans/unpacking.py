"""Unpack a data folder's line tables into temporary files for jobs that need file input."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowhouse.operators.formats import XML
from rowhouse.schemas import DUMP_TABLES
from rowhouse.sinks.text_files import unpack_in_parts
from rowhouse.sources.data_folder import dump_lines
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import scratch_folder


@contextmanager
def unpacked(lines: DataFrame, expected: Iterable[str] = ()) -> Iterator[Location]:
    """Yield a temporary shared directory containing the files unpacked from a line table."""
    with scratch_folder(lines.sparkSession) as folder:
        yield unpack_in_parts(lines, folder, expected)


def unpacked_dump(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = DUMP_TABLES
) -> AbstractContextManager[Location]:
    """Return a context manager for a temporary shared directory of ``<Table>.xml`` files."""
    return unpacked(
        dump_lines(spark, data_dir, tables), expected=map(XML.file_name, tables)
    )
