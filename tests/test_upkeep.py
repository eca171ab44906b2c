"""Test dataset integrity across sequences of jobs. All malformed input is synthetic."""

from __future__ import annotations

import bz2

import pytest

from rowhouse.audits import queries as audits
from rowhouse.cli import main
from rowhouse.plans import ingest
from rowhouse.plans import queries as jobs
from rowhouse.plans.load import FAILED, Export, OnError
from rowhouse.plans.refresh import append_file
from rowhouse.plans.rejoining import load_rejoined
from rowhouse.plans.release import release_dataset
from rowhouse.plans.replay import replay_quarantine
from rowhouse.schemas import TAGS
from rowhouse.sinks.dataset import Dataset
from rowhouse.sources.data_folder import dump_lines
from rowhouse.storage.joining import CannotJoinError
from rowhouse.storage.workspace import SHARED_FOLDER_SETTING
from tests.support.compare import assert_rows
from tests.support.files import (
    json_lines,
    local,
    list_names,
    snapshot_mtimes,
    write_dump_file,
)
from tests.support.odd_site import write_line_table
from tests.support.session import settings

TAGS_ONLY_CONFIG = {"tables": ["Tags"], "lookups": []}


@pytest.fixture
def dataset(folder) -> Dataset:
    return Dataset(folder / "dataset")


@pytest.fixture
def dump(tmp_path):
    lines = ['<row Id="1" />', '<row Id="2" Count="many" />', "<row first"]
    return write_dump_file(tmp_path / "dump", "Tags", lines).parent


def test_append_and_replay_preserve_rejects_without_duplicating_rows(
    dump, dataset, folder
):
    ingest.ingest_dump(dump, dataset, **TAGS_ONLY_CONFIG, on_error=OnError.QUARANTINE)
    replay_quarantine(dataset, TAGS)
    new_lines = [
        f'<row Id="{tag_id}" Count="{n}" X="" />'
        for tag_id, n in [(2, 1), (4, 2), (4, 3)]
    ]
    write_dump_file(dump, "Tags", [*new_lines, '<row Id="3" />', "<row second"])
    append_file(dump, TAGS, dataset)
    assert len(json_lines(dataset.export_file("Tags").read_bytes())) == 3
    replay_quarantine(dataset, TAGS)

    mtimes_before = snapshot_mtimes(dataset.root)
    assert (
        append_file(dump, TAGS, dataset).count()
        == replay_quarantine(dataset, TAGS).count()
        == 0
    )
    assert snapshot_mtimes(dataset.root) == mtimes_before

    write_dump_file(dump, "Tags", ["<row third"])
    append_file(dump, TAGS, dataset)
    rejects = ["<row first", "<row second", "<row third"]
    assert_rows(dataset.errors(["Tags"]).select("record"), zip(rejects))
    tags_file, *lookup_files = release_dataset(dataset, folder / "release", ["Tags"])
    released = sorted(
        json_lines(bz2.decompress(tags_file.read_bytes())), key=lambda row: row["Id"]
    )
    assert released == [
        {"Id": "1"},
        {"Id": "2"},
        {"Id": "3"},
        {"Id": "4", "Count": "3"},
    ]
    assert len(lookup_files) == 3


def test_release_aborts_when_export_differs_from_table(dump, dataset, folder):
    ingest.ingest_dump(dump, dataset, **TAGS_ONLY_CONFIG, on_error=OnError.QUARANTINE)
    dataset.withdraw_export("Tags")
    dataset.export_file("Tags").write_bytes(b'{"Id":"9"}\n')
    with pytest.raises(ValueError, match="differ"):
        release_dataset(dataset, folder / "release", ["Tags"])
    assert not (folder / "release").exists()


def test_replays_quarantined_records_from_restored_release(dataset, folder):
    (folder / "release" / "Tags.jsonl").write_bytes(
        b'{"Id":"1","Count":"many"}\n{"Id"\n'
    )
    ingest.restore_release(folder / "release", dataset, on_error=OnError.QUARANTINE)
    assert_rows(replay_quarantine(dataset, TAGS).select("Id", "n_nulled"), [(1, 1)])


def test_cli_fails_on_missing_or_empty_input(spark, tmp_path):
    for input_arg in (f"--input={tmp_path}/absent", f"--input={tmp_path}"):
        assert main(["compress", input_arg, f"--output={tmp_path}/out"]) == 1
        assert (
            main(["restore", input_arg, f"--datasets={tmp_path}", "--dataset=a"]) == 1
        )


def test_unquoted_json_numbers_are_loaded_verbatim(spark, tmp_path):
    texts = [
        "1.50",
        "1e3",
        "0.00001",
        "-0",
        "12345678901234567890.123",
        "1e400",
        '[2.0,"3"]',
    ]
    lines = [
        f'{{"Id":{n},"PostId":1,"Score":0,"Text": {text} }}'
        for n, text in enumerate(texts)
    ]
    lines += ['{"Id":1e1,"PostId":1,"Score":0}', '{"Id":01,"PostId":1,"Score":0}']
    write_line_table(
        tmp_path, "export_lines", (("Comments.jsonl", line) for line in lines)
    )
    assert_rows(
        jobs.load_jsonl_table(spark, str(tmp_path)).select("Id", "Text"),
        enumerate(texts),
    )
    restored = jobs.restore_release(spark, str(tmp_path))
    assert_rows(restored.select("n_loaded", "n_quarantined"), [(7, 2)])


def test_custom_lookup_is_loaded_and_released(
    spark, dump, dataset, folder, monkeypatch
):
    job_descriptions = set()
    original_load_table = ingest.load_table

    def load_table_spy(*args, **kwargs):
        job_descriptions.add(
            spark.sparkContext.getLocalProperty("spark.job.description")
        )
        return original_load_table(*args, **kwargs)

    monkeypatch.setattr(ingest, "load_table", load_table_spy)
    content = b'{"Id": "1", "Type": "Linked"}\n{"Id":3,"Type":"Duplicate"}'
    (folder / "own" / "LinkType.jsonl").write_bytes(content)
    common_args = (
        f"--datasets={local(folder)} --dataset=dataset --tables Tags --lookups LinkType"
    )
    ingest_args = [
        f"--lookup-files={folder}/own",
        "--job-name=night",
        "--on-error=quarantine",
    ]
    assert main(["ingest", f"--input={dump}", *ingest_args, *common_args.split()]) == 0
    assert main(["publish", f"--output={folder}/release", *common_args.split()]) == 0

    assert job_descriptions == {"night-tags", "night-linktype"}
    lookup_df = spark.read.parquet(str(dataset.tables_folder / "LinkType"))
    assert_rows(lookup_df, [(1, "Linked"), (3, "Duplicate")])
    assert list_names(folder / "release") == ["LinkType.jsonl.bz2", "Tags.jsonl.bz2"]
    assert (
        bz2.decompress((folder / "release" / "LinkType.jsonl.bz2").read_bytes())
        == content
    )


def test_missing_or_invalid_lookup_fails(dump, dataset, folder):
    lookup_dir = (folder / "own" / "VoteType.jsonl").write_bytes(b'{"Id":"1"}').parent
    with pytest.raises(FileNotFoundError):
        ingest.ingest_dump(
            dump, dataset, tables=[], lookups=["LinkType"], lookup_dir=lookup_dir
        )
    (result,) = ingest.ingest_dump(
        dump, dataset, tables=[], lookups=["VoteType"], lookup_dir=lookup_dir
    )
    assert result.status == FAILED
    with pytest.raises(ValueError, match="failed to load"):
        release_dataset(dataset, folder / "release")


def test_store_without_concat_requires_parts_export_mode(dump, store, folder):
    dataset = Dataset(store / "dataset")
    options = TAGS_ONLY_CONFIG | {"on_error": OnError.QUARANTINE}
    with pytest.raises(CannotJoinError):
        ingest.ingest_dump(dump, dataset, **options)
    assert list_names(folder) == ["dump"]
    ingest.ingest_dump(dump, dataset, **options, export=Export.PARTS)
    (file,) = release_dataset(
        dataset, store / "release", **TAGS_ONLY_CONFIG, in_parts=True
    )
    assert len(json_lines(bz2.decompress(file.children()[0].read_bytes()))) == 2


@pytest.mark.parametrize(
    "query",
    [
        jobs.export_single_file,
        jobs.export_json_array,
        jobs.compress_jsonl_bz2,
        jobs.ingest_table,
    ],
    ids=lambda query: query.__name__,
)
def test_part_file_output_matches_single_file_output(spark, odd_site, store, query):
    expected = query(spark, odd_site).drop("compressed_bytes").collect()
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {SHARED_FOLDER_SETTING: str(store)}
    ):
        assert_rows(
            query(spark, odd_site, in_parts=True).drop("compressed_bytes"), expected
        )


def test_raw_line_audit_accepts_dump_directory(spark, dump):
    line_counts = audits.scan_dump_lines(spark, str(dump), ["Tags"])
    assert_rows(
        line_counts.select("file_name", "n_lines", "n_row_lines"), [("Tags.xml", 6, 3)]
    )


def test_reassembles_multiline_record_split_at_any_offset(
    spark, dataset, tmp_path, as_if_large
):
    record = """ <row Id="1" TagName='a/> &amp; "\U0001f600"'></row>"""
    offsets = range(len(" <row"), len(record))
    lines = [
        line for i in offsets for line in (record[:i], "", record[i:], " ", "</tags>")
    ]
    lines += ['<row Id="2"', ' X="', '" />', "<row lost", "<ROW />"]
    write_line_table(tmp_path, "dump_lines", (("Tags.xml", line) for line in lines))
    reassembled_df = load_rejoined(dump_lines(spark, str(tmp_path)), dataset, [TAGS])
    invalid_record = '<row Id="2" X="" />'
    assert_rows(
        reassembled_df.select("line", "is_clean"),
        [(record, 1)] * len(offsets) + [(invalid_record, 0)],
    )
    assert_rows(
        dataset.read(TAGS).select("tag_name"), [('a/> & "\U0001f600"',)] * len(offsets)
    )
    assert_rows(
        dataset.errors(["Tags"]).select("record"), zip([invalid_record, "<row lost"])
    )
