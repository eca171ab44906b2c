"""Concatenate part files without routing all the data through a single task or process.

The strategy depends only on the file system. HDFS relinks the parts' blocks without moving data.
On a mounted file system, which all executors must share, a separate task copies each part to its
offset. Other stores do not support concatenation, so their outputs must remain part files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa

from rowhouse.storage.location import Location

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_BUFFER_BYTES = 1 << 20


class CannotJoinError(OSError):
    """Raised when single-file output is requested on a store that cannot concatenate files."""


def require_joinable(folder: Location) -> None:
    """Raise if the store cannot concatenate, so ``join_files`` callers can fail before writing."""
    if not (folder.mounted_path or _supports_concat(folder)):
        raise CannotJoinError(
            f"the store of {folder} cannot join parts into one file;"
            " keep the output in parts with in_parts=True, --in-parts or --export parts"
        )


def join_files(
    pieces: Sequence[Location | bytes],
    stage: Location,
    target: Location,
    in_parts: bool = False,
) -> None:
    """Concatenate literal bytes and files in ``stage`` into ``target``, consuming the files.

    With ``in_parts``, ``target`` is instead a folder of sequentially named part files, which Spark
    reads like a single file. In both cases, the output is renamed to ``target`` only once complete.
    """
    files = (
        _new_part_path(stage).write_bytes(p) if isinstance(p, bytes) else p
        for p in pieces
    )
    non_empty_files = [(file, size) for file in files if (size := file.size())]
    parts = [part for part, _ in non_empty_files]
    sizes = [size for _, size in non_empty_files]
    joined = _new_part_path(stage)
    if in_parts:
        joined.make_folder()
        for index, part in enumerate(parts):
            part.move_to(joined / f"part-{index:07d}-{target.name}")
    elif len(parts) < 2:
        joined = parts[0] if parts else joined.write_bytes(b"")
    elif stage.mounted_path:
        # The local file system also reports concat support, but it overwrites the first part.
        _copy_in_parallel(parts, sizes, joined)
    else:
        require_joinable(stage)
        _concat_hdfs_parts(parts, joined)
    if joined.size() != sum(sizes):
        raise OSError(
            f"joining {target} gave {joined.size()} bytes instead of {sum(sizes)}"
        )
    joined.move_to(target)


def _new_part_path(stage: Location) -> Location:
    return stage / f"piece-{uuid.uuid4().hex}"


def _supports_concat(folder: Location) -> bool:
    return folder.file_system.hasPathCapability(folder.path, _CONCAT_CAPABILITY)


def _concat_hdfs_parts(parts: Sequence[Location], joined: Location) -> None:
    """Move the parts next to ``joined`` and concatenate them. HDFS requires a common parent."""
    sc = joined.spark.sparkContext
    first, *rest = parts
    first.move_to(joined)
    source_paths = sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Path, len(rest))
    for index, part in enumerate(rest):
        source = joined.parent / f"{joined.name}-{index}"
        part.move_to(source)
        source_paths[index] = source.path
    joined.file_system.concat(joined.path, source_paths)


def _copy_in_parallel(
    parts: Sequence[Location], sizes: Sequence[int], joined: Location
) -> None:
    """Copy the parts to their offsets in ``joined`` in parallel, then verify the result.

    Task retries are idempotent because they write the same bytes at the same offset. Some mounts,
    such as object store mounts, lose concurrent writes to a file, so every byte is read back after
    all writes finish.
    """

    def write_block(block: bytes, output: BinaryIO) -> None:
        output.write(block)

    def verify_block(block: bytes, output: BinaryIO) -> None:
        if output.read(len(block)) != block:
            raise OSError(
                f"{output.name} lost a write; keep outputs in parts on this mount"
            )

    joined.write_bytes(b"")
    _for_each_block(parts, sizes, joined, "r+b", write_block)
    _for_each_block(parts, sizes, joined, "rb", verify_block)


def _for_each_block(
    parts: Sequence[Location],
    sizes: Sequence[int],
    joined: Location,
    mode: str,
    action: Callable[[bytes, BinaryIO], None],
) -> None:
    """Call ``action`` with each block and ``joined`` opened at its offset, in one task per part."""
    part_offsets = list(
        zip((part.mounted_path for part in parts), accumulate(sizes, initial=0))
    )
    joined_path = joined.mounted_path

    def process_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_path, offset in (
                part_offsets[index] for index in batch["id"].to_pylist()
            ):
                with open(part_path, "rb") as source, open(joined_path, mode) as output:
                    output.seek(offset)
                    while block := source.read(_BUFFER_BYTES):
                        action(block, output)
            yield batch

    part_ids = joined.spark.range(0, len(parts), numPartitions=len(parts))
    part_ids.mapInArrow(process_parts, part_ids.schema).write.format("noop").mode(
        "append"
    ).save()
