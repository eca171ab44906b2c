"""Write a single-column DataFrame as text files with predictable names.

Each task writes its own part file without a shuffle. The parts are then concatenated into the
requested number of files, so a small file count never reduces upstream parallelism. With
``in_parts``, required on stores that cannot concatenate, each output stays a folder of part files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame

from rowhouse.concurrency import run_concurrently
from rowhouse.functions.sql import ROW_IN_TASK, identifier
from rowhouse.operators.frames import ensure_min_partitions
from rowhouse.storage.joining import join_files, require_joinable
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import staging

_CODECS = {"bz2": "bzip2", "gz": "gzip"}

Framing = Callable[[list[Location]], list[Location | bytes]]


def write_single_file(
    lines: DataFrame, target: Location, in_parts: bool = False
) -> Location:
    """Write exactly one file, compressed if its name ends in ``.bz2`` or ``.gz``.

    Both formats support concatenated streams, so the parts are also compressed in parallel.
    """
    target.require_absent()
    if not in_parts:
        require_joinable(target)
    with staging(target.parent) as staging_dir:
        join_files(
            _write_parts(lines, staging_dir / target.name),
            staging_dir,
            target,
            in_parts,
        )
    return target


def write_jsonl_shards(
    objects: DataFrame, prefix: Location, num_shards: int = 0, in_parts: bool = False
) -> list[Location]:
    """Write JSON strings to shards named like ``<prefix>-00000-of-00004.jsonl``.

    ``num_shards=0`` writes one shard per task, which needs no concatenation and works on any store.
    """
    if num_shards and not in_parts:
        require_joinable(prefix)
    lines = _ensure_min_shards(num_shards, objects)
    return _write_shards(lines, prefix, ".jsonl", num_shards, list, in_parts)


def write_json_arrays(
    objects: DataFrame, prefix: Location, num_shards: int = 0, in_parts: bool = False
) -> list[Location]:
    """Like ``write_jsonl_shards``, but each ``.json`` shard is one complete JSON array."""
    if not in_parts:
        require_joinable(prefix)
    json_col = identifier(objects.columns[0])
    items = _ensure_min_shards(num_shards, objects).selectExpr(
        f"if({ROW_IN_TASK} = 0, '', ',') || {json_col}"
    )
    return _write_shards(items, prefix, ".json", num_shards, _as_json_array, in_parts)


def unpack_files(
    lines: DataFrame, folder: Location, in_parts: bool = False
) -> Location:
    """Write one file per ``file_name``, with its lines ordered by ``line_id``."""
    if not in_parts:
        require_joinable(folder)
    with staging(folder) as staging_dir:
        partition_dirs = _write_by_file(
            lines.orderBy("file_name", "line_id"), staging_dir
        )
        concat_jobs = (
            partial(
                join_files,
                _sort_by_task_id(partition_dir.children()),
                staging_dir,
                folder / name,
                in_parts,
            )
            for name, partition_dir in partition_dirs.items()
        )
        run_concurrently(folder.spark, concat_jobs)
    return folder


def unpack_in_parts(
    lines: DataFrame, folder: Location, expected_files: Iterable[str] = ()
) -> Location:
    """Like ``unpack_files``, but skip the global sort and concatenation, which loads do not need.

    Each output is a folder of part files. All ``expected_files`` are created, even if empty.
    """
    with staging(folder) as staging_dir:
        # The reader strips a byte-order mark at the start of a part file, so sort such lines last.
        has_bom = lines["line"].startswith("\N{BYTE ORDER MARK}")
        partition_dirs = _write_by_file(
            lines.sortWithinPartitions("file_name", has_bom), staging_dir
        )
        for name, partition_dir in partition_dirs.items():
            partition_dir.move_to(folder / name)
    for name in set(expected_files) - set(partition_dirs):
        (folder / name).make_folder()
    return folder


def _write_by_file(lines: DataFrame, staging_dir: Location) -> dict[str, Location]:
    output_dir = staging_dir / "files"
    lines.select("file_name", "line").write.partitionBy("file_name").text(
        str(output_dir), "none"
    )
    return {
        unquote(entry.name.partition("=")[2]): entry for entry in output_dir.children()
    }


def _ensure_min_shards(num_shards: int, df: DataFrame) -> DataFrame:
    if num_shards < 0:
        raise ValueError(
            f"the number of shards must not be negative, but is {num_shards}"
        )
    return ensure_min_partitions(df, num_shards) if num_shards > 1 else df


def _write_shards(
    lines: DataFrame,
    prefix: Location,
    suffix: str,
    num_shards: int,
    add_framing: Framing,
    in_parts: bool,
) -> list[Location]:
    folder = prefix.parent
    for entry in folder.children():
        if entry.name.startswith(f"{prefix.name}-0") and entry.name.endswith(suffix):
            raise FileExistsError(f"{entry} is left from another export")
    with staging(folder) as staging_dir:
        parts = _write_parts(lines, staging_dir / "parts")
        shard_count = num_shards or max(len(parts), 1)
        shards = [
            folder / f"{prefix.name}-{i:05d}-of-{shard_count:05d}{suffix}"
            for i in range(shard_count)
        ]
        concat_jobs = (
            partial(
                join_files,
                add_framing(parts[index::shard_count]),
                staging_dir,
                shard,
                in_parts,
            )
            for index, shard in enumerate(shards)
        )
        run_concurrently(folder.spark, concat_jobs)
    return shards


def _write_parts(lines: DataFrame, folder: Location) -> list[Location]:
    codec = _CODECS.get(folder.name.rpartition(".")[2], "none")
    lines.write.option("maxRecordsPerFile", 0).text(str(folder), compression=codec)
    return _sort_by_task_id(folder.children())


def _sort_by_task_id(parts: list[Location]) -> list[Location]:
    return sorted(parts, key=lambda part: int(part.name.split("-")[1]))


def _as_json_array(parts: list[Location]) -> list[Location | bytes]:
    pieces: list[Location | bytes] = []
    for part in parts:
        if part.size():
            pieces += [b"," if pieces else b"[\n", part]
    return [*pieces, b"]\n"] if pieces else [b"[]\n"]
