"""Test ingestion outputs, validation and crash recovery. The invalid lines are synthetic."""

from __future__ import annotations

import bz2
import gzip
from datetime import datetime

import pytest

from rowhouse.cli import main
from rowhouse.plans.ingest import ingest_dump, restore_release
from rowhouse.plans.load import FAILED, LOADED, SKIPPED, Export, OnError, load_table
from rowhouse.plans.release import build_release, compress_exports, record_manifest
from rowhouse.plans.replay import replay_quarantine
from rowhouse.plans.verification import verify_release
from rowhouse.schemas import BADGES, TAGS
from rowhouse.sinks.dataset import Dataset
from rowhouse.sinks.tables import TableNotEmptyError, VersionedTable
from rowhouse.sources.text_files import read_lines
from rowhouse.storage.location import Location
from tests.support.compare import assert_rows
from tests.support.files import json_lines, list_names, snapshot_mtimes, write_dump_file
from tests.support.session import settings

CLEAN_LINE = '  <row Id="007" UserId="8" Name="Q&amp;A" Date="2021-03-14T02:30:00" TagBased="yes" />'
RECOVERABLE_LINE = '  <row Id="2" UserId="8" Class="gold" Extra="x" />'
INCOMPLETE_LINE = '  <row Id="3" />'
TRUNCATED_LINE = '  <row Id="4" Use'

CLEAN_ROW = (7, 8, "Q&A", datetime(2021, 3, 14, 2, 30), None, True)
TABLES = {"tables": ["Badges", "Tags"], "lookups": ["PostType"]}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def dump(tmp_path):
    write_dump_file(
        tmp_path / "dump",
        "Badges",
        [CLEAN_LINE, CLEAN_LINE, RECOVERABLE_LINE, INCOMPLETE_LINE, TRUNCATED_LINE],
    )
    write_dump_file(tmp_path / "dump", "Tags", ['  <row Id="1" TagName="c#" />'])
    return tmp_path / "dump"


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset.at(spark, tmp_path / "datasets", "2021_04_06")


def load_badges(dump, dataset, **options):
    options = {
        "tables": ["Badges"],
        "lookups": [],
        "on_error": OnError.QUARANTINE,
    } | options
    return [result.status for result in ingest_dump(dump, dataset, **options)]


def assert_badges_are_complete(dataset):
    assert_rows(dataset.table(BADGES).read(), [CLEAN_ROW] * 2)
    quarantined_df = dataset.quarantine("Badges").read().select("line")
    assert_rows(
        quarantined_df, zip([RECOVERABLE_LINE, INCOMPLETE_LINE, TRUNCATED_LINE])
    )
    exported = json_lines(dataset.export_file("Badges").read_bytes())
    assert [record["Id"] for record in exported] == ["007", "007", "2", "3"]
    assert exported[2] == {"Id": "2", "UserId": "8", "Class": "gold", "Extra": "x"}


def test_strict_load_does_not_commit_invalid_table_and_rejects_rerun(
    spark, dump, dataset
):
    results = ingest_dump(dump, dataset, **TABLES)
    assert [(r.status, r.n_errors) for r in results] == [
        (FAILED, 4),
        (LOADED, 0),
        (LOADED, 0),
    ]
    assert list_names(dataset.tables_folder) == ["PostType", "Tags"]
    assert list_names(dataset.export_folder) == ["PostType.jsonl", "Tags.jsonl"]
    labels = json_lines(dataset.export_file("PostType").read_bytes())
    assert labels[0] == {"Id": "1", "Type": "Question"}
    assert dataset.quarantine("Badges").read().count() == 3

    mtimes_before = snapshot_mtimes(dataset.root)
    with pytest.raises(FileNotFoundError):
        replay_quarantine(dataset, BADGES)
    with pytest.raises(TableNotEmptyError):
        ingest_dump(dump, dataset, on_error=OnError.QUARANTINE, **TABLES)
    assert snapshot_mtimes(dataset.root) == mtimes_before

    dataset.register()
    assert_rows(spark.sql("SELECT TagName FROM `2021_04_06`.Tags"), [("c#",)])


def test_missing_input_file_fails_before_any_write(dump, dataset):
    with pytest.raises(FileNotFoundError):
        ingest_dump(dump, dataset)
    assert not dataset.root.exists()


@pytest.mark.parametrize(
    "lost", ["tables/Badges", "quarantine/Badges", "export/Badges", "export/PostType"]
)
def test_load_resumes_after_crash_at_any_commit_step(dump, dataset, monkeypatch, lost):
    original_move_to = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        if lost in str(target):
            raise SimulatedCrash
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", move_or_crash)
        load_badges(dump, dataset, lookups=["PostType"])
    statuses = load_badges(dump, dataset, lookups=["PostType"], resume=True)
    assert sorted(statuses) == [LOADED, SKIPPED]
    assert_badges_are_complete(dataset)

    mtimes_before = snapshot_mtimes(dataset.root)
    assert load_badges(dump, dataset, lookups=["PostType"], resume=True) == [
        SKIPPED,
        SKIPPED,
    ]
    assert snapshot_mtimes(dataset.root) == mtimes_before


@pytest.mark.parametrize(
    ("suffix", "compress"), [("bz2", bz2.compress), ("gz", gzip.compress)]
)
def test_load_reads_all_rows_from_compressed_crlf_input(
    spark, folder, dataset, monkeypatch, suffix, compress
):
    monkeypatch.setattr("rowhouse.sources.text_files._GZIP_BYTES_PER_TASK", 5000)
    streams = (
        compress(
            b"".join(b'  <row Id="%d" />\r\n' % n for n in range(start, start + 3000))
        )
        for start in range(0, 12_000, 3000)
    )
    (folder / f"Tags.xml.{suffix}").write_bytes(b"".join(streams))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        ingest_dump(folder, dataset, tables=["Tags"], lookups=[], export=Export.PARTS)
    assert_rows(dataset.read(TAGS).select("id"), zip(range(12_000)))
    assert dataset.export_file("Tags").is_folder()
    assert spark.read.text(str(dataset.export_file("Tags"))).count() == 12_000


def test_line_ids_increase_monotonically_across_splits(spark, folder):
    file = (folder / "Tags.xml").write_bytes(b"".join(b"%d\n" % n for n in range(3000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines = read_lines(file, "Tags", numbered=True).orderBy("line_id").collect()
    assert [int(row.line) for row in lines] == list(range(3000))


def test_partitioned_load_writes_one_partition_per_month(spark, dump, dataset):
    file = write_dump_file(dump, "Badges", [CLEAN_LINE, '<row Id="1" UserId="1" />'])
    load_table(
        read_lines(Location.of(spark, file), "Badges"),
        BADGES,
        dataset,
        by_month_of="Date",
    )
    partitions = dataset.monthly_table(BADGES).location.children()
    assert [partition.name for partition in partitions] == [
        "month=2021-03",
        "month=unknown",
    ]
    assert_rows(dataset.read(BADGES), [CLEAN_ROW, (1, 1, None, None, None, None)])
    with pytest.raises(ValueError, match="by month"):
        replay_quarantine(dataset, BADGES)


def test_replay_is_idempotent_after_crash(dump, dataset, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    load_badges(dump, dataset)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionedTable, "replace", crash)
        replay_quarantine(dataset, BADGES)
    recovered_row = (2, 8, None, None, None, None)
    assert_rows(replay_quarantine(dataset, BADGES), [(*recovered_row, 1, 1)])
    assert_rows(replay_quarantine(dataset, BADGES), [])
    assert_rows(dataset.table(BADGES).read(), [CLEAN_ROW, CLEAN_ROW, recovered_row])
    assert_rows(
        dataset.quarantine("Badges").read().select("line"),
        zip([INCOMPLETE_LINE, TRUNCATED_LINE]),
    )


def test_verify_release_writes_unmatched_rows(spark, dump, dataset, folder):
    load_badges(dump, dataset)
    altered_export = (
        dataset.export_file("Badges").read_bytes().replace(b'"Q&A"', b'"Q&a"', 1)
    )
    (folder / "altered" / "Badges.jsonl").write_bytes(altered_export)
    report = verify_release(dataset, folder / "altered", folder / "unmatched", [BADGES])
    assert_rows(report, [("Badges", 2, 4, 2, 1, 2)])
    unmatched_df = spark.read.parquet(str(folder / "unmatched"))
    actual_df = unmatched_df.selectExpr(
        "side", "get_json_object(row, '$.Name')", "n_rows"
    )
    assert_rows(actual_df, [("table", "Q&A", 1), ("export", "Q&a", 1)])


def test_cli_round_trips_dump_through_release(spark, dump, folder, tmp_path):
    def run_cli(command: str) -> int:
        return main(
            [*command.replace("@", f"{tmp_path}/").split(), "--tables", "Badges"]
        )

    assert run_cli("check --input @dump --output @errors") == 1
    assert run_cli("ingest --input @dump --datasets @sets --dataset a --lookups") == 1
    assert (
        run_cli(
            "ingest --input @dump --datasets @sets --dataset a --on-error quarantine"
        )
        == 0
    )
    assert (
        run_cli(
            "ingest --input @dump --datasets @sets --dataset a --on-error quarantine"
        )
        == 1
    )
    assert_badges_are_complete(Dataset(folder / "sets" / "a"))
    assert run_cli("verify --datasets @sets --dataset a --unmatched @unmatched") == 0
    assert (
        run_cli("release --input @dump --output @release --quarantine @malformed") == 0
    )
    assert len(list_names(folder / "release")) == 4
    assert (
        run_cli(
            "restore --input @release --datasets @sets --dataset b --on-error quarantine"
        )
        == 0
    )
    assert_rows(Dataset(folder / "sets" / "b").read(BADGES), [CLEAN_ROW] * 2)

    assert run_cli("infer --input @dump --output @schemas") == 0
    assert (
        run_cli("ingest --input @dump --datasets @sets --dataset c --schemas @schemas")
        == 1
    )
    assert_rows(
        Dataset(folder / "sets" / "c").quarantine("Badges").read().select("line"),
        [(TRUNCATED_LINE,)],
    )


def test_multipart_exports_can_be_compressed_and_restored(spark, dump, dataset, folder):
    load_badges(dump, dataset, export=Export.PARTS)
    compressed_files = compress_exports(
        spark, dataset.export_folder, folder / "compressed", True
    )
    release_files = build_release(
        spark, dump, folder / "built", folder / "bad", ["Badges"], [], True
    )
    for files in (compressed_files, release_files):
        assert files[0].is_folder()
        assert_rows(
            record_manifest(files), [("Badges.jsonl.bz2", 4, 15, 66, files[0].size())]
        )
    restored = Dataset(folder / "restored")
    restore_release(folder / "built", restored, on_error=OnError.QUARANTINE)
    assert_rows(restored.read(BADGES), [CLEAN_ROW] * 2)


def test_cli_upserts_and_appends_from_newer_dump(dump, dataset, tmp_path):
    ingest_dump(dump, dataset, tables=["Tags"], lookups=[])
    new_lines = [
        '<row Id="2" TagName="first" />',
        '<row Id="2" TagName="last" />',
        '<row Id="1" />',
    ]
    write_dump_file(tmp_path / "later", "Tags", [*new_lines, TRUNCATED_LINE])
    common_args = [
        f"--input={tmp_path}/later",
        f"--datasets={dataset.root.parent}",
        "--tables=Tags",
    ]

    assert main(["upsert", *common_args, "--dataset=next", "--base=absent"]) == 1
    assert main(["upsert", *common_args, "--dataset=next", "--base=2021_04_06"]) == 0
    merged = Dataset(dataset.root.parent / "next")
    assert_rows(merged.read(TAGS).select("id", "tag_name"), [(1, None), (2, "last")])
    assert_rows(
        merged.errors(["Tags"]).select("reason", "record"),
        [("malformed_record", TRUNCATED_LINE)],
    )

    assert main(["append", *common_args, "--dataset=2021_04_06"]) == 0
    assert_rows(dataset.read(TAGS).select("id", "tag_name"), [(1, "c#"), (2, "last")])


def test_cli_writes_query_result(spark, odd_site, tmp_path):
    (tmp_path / "settings").write_text(
        f"--input={odd_site}\n--output={tmp_path}/result"
    )
    assert main(["query", f"@{tmp_path}/settings", "--name", "no_such_query"]) == 1
    assert main(["query", f"@{tmp_path}/settings", "--name", "scan_dump_lines"]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 8
