"""Compress text files with bzip2, parallelizing each file across Spark tasks."""

from __future__ import annotations

import bz2
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.sql import ROW_IN_TASK
from rowhouse.storage.joining import join_files, require_joinable
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import staging

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The text reader strips a leading byte-order mark (BOM), so it is restored as a separate stream.
_BOM_STREAM = bz2.compress(BOM_UTF8)

# Streams are written with the text writer. Each is followed by an empty stream minus its last byte,
# which the writer appends as the line separator.
_EMPTY_STREAM = bz2.compress(b"")


def compress_file(
    source: Location, target: Location, in_parts: bool = False
) -> Location:
    """Write one bzip2 file that decompresses to ``source``, byte for byte.

    Each input split becomes a separate bzip2 stream. The streams are concatenated in split order,
    or kept as part files with ``in_parts``. No shuffle is needed, and the source is left in place.
    The source may itself be a directory of part files, which are ordered by name.
    """
    target.require_absent()
    if not in_parts:
        require_joinable(target)
    with staging(target.parent) as staging_dir:
        parts = [part for part in _list_parts(source) if part.size()]
        has_bom = any(
            part.read_bytes(length=len(BOM_UTF8)) == BOM_UTF8 for part in parts[:1]
        )
        streams = [_BOM_STREAM] if has_bom else []
        if sum(part.size() for part in parts) > (len(BOM_UTF8) if has_bom else 0):
            streams += _compress_splits(source, staging_dir)
            if parts[-1].read_bytes(offset=parts[-1].size() - 1) != b"\n":
                streams[-1:] = _strip_trailing_newline(
                    streams[-1], staging_dir / "open-ended"
                )
        join_files(streams or [_EMPTY_STREAM], staging_dir, target, in_parts)
    return target


def read_decompressed_lines(file: Location) -> DataFrame:
    """Read the lines of a ``compress_file`` output as ``value``, byte for byte, including any BOM."""
    parts = _list_parts(file)
    if parts[0].read_bytes(length=len(_BOM_STREAM)) != _BOM_STREAM:
        return _read_lines(file)
    first_part, *remaining_parts = parts[1:] or parts
    is_first_line = f"_metadata.file_block_start = 0 AND {ROW_IN_TASK} = 0"
    lines_with_bom = _read_lines(first_part).selectExpr(
        f"if({is_first_line}, '\N{BYTE ORDER MARK}', '') || value"
    )
    remaining_lines = file.spark.read.text(
        [part.pattern for part in remaining_parts], lineSep="\n"
    )
    return remaining_lines.union(lines_with_bom)


def _list_parts(file: Location) -> list[Location]:
    return file.children() if file.is_folder() else [file]


def _read_lines(file: Location) -> DataFrame:
    """Read lines, using a ViewFS alias for names starting with ``_`` or ``.``, which Spark skips."""
    reader = file.spark.read.option("lineSep", "\n")
    if not file.name.startswith(("_", ".")):
        return reader.text(file.pattern)
    alias = f"/file.{file.name.rpartition('.')[2]}"
    reader.option(
        f"fs.viewfs.mounttable.alias.link.{alias}", file.path.toUri().toString()
    )
    return reader.option("fs.viewfs.impl.disable.cache", True).text(
        f"viewfs://alias{alias}"
    )


def _compress_splits(source: Location, staging_dir: Location) -> list[Location]:
    """Write one bzip2 stream per split and return the files, ordered by source part and offset.

    Tasks use libbz2 because Hadoop's codec is much slower without its native library.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, chunks in groupby(_texts_by_split(batches), itemgetter(0)):
            compressor = bz2.BZ2Compressor()
            blocks = [compressor.compress(text) for _, text in chunks]
            stream = b"".join([*blocks, compressor.flush(), _EMPTY_STREAM[:-1]])
            yield pa.record_batch({"split": [split], "stream": [stream]})

    split_columns = ("_metadata.file_name", "_metadata.file_block_start")
    lines = _read_lines(source).selectExpr(
        *split_columns, r"binary(value || '\n') AS line"
    )
    streams = lines.mapInArrow(compress, "split string, stream binary")
    output_dir = staging_dir / "splits"
    writer = streams.selectExpr("split", "string(stream)").write.partitionBy("split")
    writer.text(str(output_dir), "none", lineSep=_EMPTY_STREAM[-1:].decode())
    return [stream for split in output_dir.children() for stream in split.children()]


def _texts_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Concatenate each batch's consecutive lines by split, yielding ``(split name, text)``."""
    for batch in batches:
        files, offsets, lines = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1), len(lines)]
        ):
            text = b"".join(lines[start:stop].to_numpy(zero_copy_only=False))
            yield f"{files[start].as_py()}-{offsets[start].as_py():020d}", text


def _strip_trailing_newline(stream: Location, output_dir: Location) -> list[Location]:
    """Recompress the last split on an executor, removing the newline added to its final line."""

    def recompress(streams: pa.Array) -> pa.Array:
        stripped = (bz2.decompress(content)[:-1] for content in streams.to_pylist())
        return pa.array([bz2.compress(text) + _EMPTY_STREAM[:-1] for text in stripped])

    stream_df = stream.spark.read.format("binaryFile").load(stream.pattern)
    recompressed = stream_df.select(
        F.arrow_udf(recompress, "binary")("content").cast("string")
    )
    recompressed.write.text(
        str(output_dir), "none", lineSep=_EMPTY_STREAM[-1:].decode()
    )
    return output_dir.children()
