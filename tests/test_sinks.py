"""Test that sinks write complete tables and files under the expected names without overwriting."""

from __future__ import annotations

import bz2
import gzip
import io
import json
import zlib
from codecs import BOM_UTF8
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from rowhouse.plans.release import checksum_manifest, compress_exports
from rowhouse.sinks.bzip2 import compress_file
from rowhouse.sinks.tables import Table, TableNotEmptyError, VersionedTable
from rowhouse.sinks.text_files import (
    unpack_files,
    write_json_arrays,
    write_jsonl_shards,
    write_single_file,
)
from rowhouse.sources import exports
from rowhouse.storage import joining
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import SHARED_FOLDER_SETTING, materialize, shared_folder
from tests.support.compare import assert_rows
from tests.support.files import json_lines, local, list_names, snapshot_mtimes
from tests.support.session import settings

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 4000,
    "spark.sql.files.openCostInBytes": 0,
}


def objects(spark, n_rows: int, n_partitions: int):
    return spark.range(0, n_rows, 1, n_partitions).selectExpr(
        "to_json(struct(id)) AS json"
    )


def test_write_if_empty_rejects_non_empty_table(spark, folder):
    table = Table(folder / "t[1]", "id bigint").write_if_empty(spark.range(0))
    table.write_if_empty(spark.range(3))
    mtimes_before = snapshot_mtimes(folder)
    with pytest.raises(TableNotEmptyError):
        table.write_if_empty(spark.range(5))
    assert snapshot_mtimes(folder) == mtimes_before
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_write_if_empty_rejects_schema_mismatch(spark, folder):
    Table(folder / "t", "id bigint").write_if_empty(spark.range(0))
    with pytest.raises(ValueError):
        Table(folder / "t", "other bigint").write_if_empty(spark.range(1).toDF("other"))


def test_append_rejects_schema_mismatch(spark, folder):
    with pytest.raises(ValueError):
        Table(folder / "t", "id bigint").append_once(
            spark.range(1).toDF("other"), "batch"
        )


def test_failed_write_preserves_previous_version(spark, folder):
    table = VersionedTable(folder / "t", "id bigint")
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 9, 1, 1).selectExpr("if(id < 8, id, raise_error('stop')) id")
        )
    assert_rows(table.read(), [(0,)])
    assert_rows(table.replace(spark.range(5, 6)).read(), [(5,)])


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = Table(folder / "t", "id bigint")
    assert [table.append_once(spark.range(2), batch_id) for batch_id in "aba"] == [
        True,
        True,
        False,
    ]
    assert (table.read().count(), table.read("b").count()) == (4, 2)


@pytest.mark.parametrize(
    ("name", "inflate"),
    [
        ("a.jsonl", bytes),
        ("a.jsonl.bz2", bz2.decompress),
        ("a.jsonl.gz", gzip.decompress),
    ],
)
def test_concatenates_part_files_into_single_file(spark, folder, name, inflate):
    file = write_single_file(objects(spark, 1000, 12), folder / name)
    assert list_names(folder) == [name]
    assert json_lines(inflate(file.read_bytes())) == [{"id": n} for n in range(1000)]
    assert spark.read.text(str(file)).count() == 1000
    with pytest.raises(FileExistsError):
        write_single_file(objects(spark, 1, 1), file)


def test_detects_lost_write_on_mounted_file_system(spark, folder, monkeypatch):
    original_for_each_block = joining._for_each_block

    def process_and_corrupt(parts, sizes, output_file, *args):
        original_for_each_block(parts, sizes, output_file, *args)
        with local(output_file).open("r+b") as file:
            file.write(bytes(10))

    monkeypatch.setattr(joining, "_for_each_block", process_and_corrupt)
    with pytest.raises(PySparkException, match="lost a write"):
        write_single_file(objects(spark, 100, 3), folder / "a.jsonl")
    assert list_names(folder) == []


def test_native_concat_receives_part_files_in_order(spark, store, tmp_path):
    class FakeConcatFileSystem:
        """Simulate HDFS concat, which appends files from the same directory and deletes them."""

        def __getattr__(self, name):
            return getattr(store.file_system, name)

        def hasPathCapability(self, path, capability):
            return True

        def concat(self, target, sources):
            target_file, *source_files = (
                tmp_path / p.toUri().getPath()[6:] for p in (target, *sources)
            )
            for file in source_files:
                assert file.parent == target_file.parent
                target_file.write_bytes(target_file.read_bytes() + file.read_bytes())
                file.unlink()

    write_single_file(
        objects(spark, 100, 12),
        Location(spark, FakeConcatFileSystem(), store.path) / "a.jsonl",
    )
    assert json_lines((tmp_path / "a.jsonl").read_bytes()) == [
        {"id": n} for n in range(100)
    ]


def test_store_without_concat_fails_fast_unless_writing_part_files(
    spark, store, folder
):
    with pytest.raises(joining.CannotJoinError, match="in_parts"):
        write_single_file(objects(spark, 1, 1), store / "a.jsonl")
    with pytest.raises(joining.CannotJoinError):
        write_json_arrays(objects(spark, 1, 1), store / "a")
    assert list_names(folder) == []

    (shard,) = write_json_arrays(objects(spark, 100, 12), store / "a", 1, in_parts=True)
    content = b"".join(part.read_bytes() for part in shard.children())
    assert json.loads(content) == [{"id": n} for n in range(100)]


def test_writes_file_for_empty_input(spark, folder):
    assert write_single_file(objects(spark, 0, 1), folder / "a").read_bytes() == b""
    compressed = write_single_file(objects(spark, 0, 1), folder / "a.bz2").read_bytes()
    assert compressed and bz2.decompress(compressed) == b""


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(0, 1), (2, 1), (100, 11)])
@pytest.mark.parametrize(
    ("write", "suffix", "read"),
    [
        (write_jsonl_shards, "jsonl", json_lines),
        (write_json_arrays, "json", json.loads),
    ],
)
def test_writes_requested_number_of_shards(
    spark, folder, write, suffix, read, n_rows, n_tasks
):
    shards = write(objects(spark, n_rows, n_tasks), folder / "Posts", 4)
    assert list_names(folder) == [f"Posts-0000{n}-of-00004.{suffix}" for n in range(4)]
    ids = [record["id"] for shard in shards for record in read(shard.read_bytes())]
    assert sorted(ids) == list(range(n_rows))
    with pytest.raises(FileExistsError):
        write(objects(spark, 1, 1), folder / "Posts", 2)


def test_compression_is_lossless(spark, folder):
    contents = {
        "long.jsonl": b"".join(b"line %d\n" % n for n in range(5000)),
        "open-ended.jsonl": b"line\n" * 2000 + b"no line feed",
        "odd [1].jsonl": BOM_UTF8 + b"a\r\n\n\rb\xff\n\n",
        "empty.jsonl": b"",
        "_b.jsonl": b"hidden\n" * 1000,
        ".b c.jsonl": BOM_UTF8 + b"hidden too",
    }
    for name, content in (contents | {"other.txt": b"x"}).items():
        (folder / "in" / name).write_bytes(content)
    with settings(spark, SMALL_SPLITS):
        compressed_files = compress_exports(spark, folder / "in", folder / "out")
    files = local(folder / "out").iterdir()
    assert {file.stem: bz2.decompress(file.read_bytes()) for file in files} == contents
    lines_by_file = {
        f"{name}.bz2": io.BytesIO(content).readlines()
        for name, content in contents.items()
    }
    expected = [
        (name, len(lines), sum(zlib.crc32(line.rstrip(b"\n")) for line in lines))
        for name, lines in lines_by_file.items()
    ]
    assert_rows(
        checksum_manifest(spark, compressed_files).drop("n_bytes", "compressed_bytes"),
        expected,
    )


def test_part_files_in_same_task_are_compressed_in_order_with_libbz2(spark, folder):
    parts = [
        b"".join(b"%d of %d\n" % (n, size) for n in range(size))
        for size in (5, 90, 40) * 9
    ]
    for index, part in enumerate(parts):
        (folder / "a.jsonl" / f"part-{index:02d}").write_bytes(part)
    with settings(
        spark, SMALL_SPLITS | {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        compressed = compress_file(
            folder / "a.jsonl", folder / "a.jsonl.bz2"
        ).read_bytes()
    assert bz2.decompress(compressed) == b"".join(parts)
    assert compressed == b"".join(
        bz2.compress(part) + bz2.compress(b"") for part in parts
    )


def test_reads_compressed_file_in_small_splits(spark, folder, monkeypatch):
    monkeypatch.setattr(exports, "BZIP2_BYTES_PER_TASK", 500, raising=False)
    uncompressed_file = write_single_file(objects(spark, 5000, 1), folder / "a.jsonl")
    with settings(spark, SMALL_SPLITS):
        compressed_file = compress_file(uncompressed_file, folder / "a.jsonl.bz2")
    conf_before = spark.conf.getAll
    result_df = exports.read_objects([compressed_file]).selectExpr("int(attrs.id)")
    assert result_df.rdd.getNumPartitions() >= compressed_file.size() // 500 > 1
    assert result_df.sparkSession is spark and spark.conf.getAll == conf_before
    assert_rows(result_df, zip(range(5000)))


def test_unpack_files_orders_lines_by_line_id(spark, folder):
    lines = spark.range(0, 600, 1, 5).selectExpr(
        "-id AS line_id", "'f ' || id % 2 AS file_name", "string(id) AS line"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        unpack_files(lines, folder)
    assert list_names(folder) == ["f 0", "f 1"]
    assert json_lines((folder / "f 1").read_bytes()) == list(range(599, 0, -2))


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_shared_folder_does_not_fall_back_to_local_disk_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
