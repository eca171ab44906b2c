"""Read dump and release files line by line, so that large files can be processed in parallel."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rowhouse.functions.sql import ROW_IN_TASK, quote
from rowhouse.operators.formats import XML, RecordFormat
from rowhouse.operators.frames import union_all
from rowhouse.schemas import DUMP_TABLES
from rowhouse.storage.location import AnyPath, Location

COMPRESSION_SUFFIXES = ("", ".bz2", ".gz")

# Dumps compress about 5x, so this much gzip input expands to a typical partition size.
_GZIP_BYTES_PER_TASK = 24 << 20

# Minimum compressed input size that justifies the overhead of a separate task.
_MIN_BYTES_PER_TASK = 512 << 10

# Reserves enough line IDs per split even when each compressed byte expands to many lines.
_LINE_IDS_PER_BYTE = 1024


def find_file(
    folder: Location, table: str, record_format: RecordFormat = XML
) -> Location | None:
    """Return the table's plain or compressed file in ``folder``, or None if it is missing."""
    name = record_format.file_name(table)
    candidates = (folder / (name + suffix) for suffix in COMPRESSION_SUFFIXES)
    return next((file for file in candidates if file.exists()), None)


def require_file(
    folder: Location, table: str, record_format: RecordFormat = XML
) -> Location:
    file = find_file(folder, table, record_format)
    if file is None:
        raise FileNotFoundError(f"{folder} has no {record_format.file_name(table)}")
    return file


def read_lines(file: Location, table: str, numbered: bool = False) -> DataFrame:
    """Read a file as ``table_name, file_name, line``, optionally with an increasing ``line_id``.

    Plain and bzip2 files are splittable. Gzip files are not, and small bzip2 files have few splits,
    so their lines are repartitioned before parsing.
    """
    line_id_expr = f"_metadata.file_block_start * {_LINE_IDS_PER_BYTE} + {ROW_IN_TASK}"
    lines = file.spark.read.text(file.pattern).selectExpr(
        f"{quote(table)} AS table_name",
        f"{quote(file.name)} AS file_name",
        "value AS line",
        f"{line_id_expr} AS line_id",
    )
    if file.name.endswith((".bz2", ".gz")):
        size = file.size()
        min_partitions = (
            size // _GZIP_BYTES_PER_TASK if file.name.endswith(".gz") else 0
        )
        lines = repartition_for_parsing(
            lines, size, lines.rdd.getNumPartitions(), min_partitions
        )
    return lines if numbered else lines.drop("line_id")


def repartition_for_parsing(
    lines: DataFrame, num_bytes: int, num_splits: float, min_partitions: int = 0
) -> DataFrame:
    """Repartition compressed input only if doing so more than doubles its parallelism.

    Parsing costs several times as much as the shuffle, but large splittable inputs need no shuffle.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min_partitions, min(cores, num_bytes // _MIN_BYTES_PER_TASK))
    return (
        lines.repartition(num_partitions, "line_id")
        if num_partitions > 2 * max(num_splits, 1)
        else lines
    )


def read_folder(
    spark: SparkSession,
    folder: AnyPath,
    tables: Iterable[str] = DUMP_TABLES,
    record_format: RecordFormat = XML,
    numbered: bool = False,
) -> DataFrame:
    """Read the lines of the given tables' files. Other files in the folder are not opened."""
    source = Location.of(spark, folder)
    return union_all(
        read_lines(require_file(source, table, record_format), table, numbered)
        for table in tables
    )


def stream_folder(spark: SparkSession, input_dir: AnyPath) -> DataFrame:
    """Stream dump files as they arrive in ``input_dir``, as ``line_id, file_name, line``.

    Each input is a ``<Table>.xml`` file of complete lines, optionally compressed, in any subfolder.
    Files must appear atomically, so write them elsewhere and then move them in. There is no
    ordering across files, so ``line_id`` is null.
    """
    lines = spark.readStream.text(
        Location.of(spark, input_dir).pattern, recursiveFileLookup=True
    )
    name_expr = r"regexp_replace(_metadata.file_name, r'\.(bz2|gz)$', '')"
    return lines.selectExpr(
        "bigint(NULL) line_id", f"{name_expr} AS file_name", "value AS line"
    )
