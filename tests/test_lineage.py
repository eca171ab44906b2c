"""Test code block lineage using synthetic edits with known results."""

from __future__ import annotations

from datetime import datetime

from rowhouse.analytics import lineage
from rowhouse.analytics import queries as analytics
from rowhouse.plain_sql import plain_sql
from rowhouse.schemas import POST_HISTORY
from tests.support.compare import assert_rows, run_sql
from tests.support.odd_site import write_site_table
from tests.support.plans import capture_input_frames, operator_metrics

READ_SNIPPET = "    file = open(path)\n    text = file.read()"
COUNT_SNIPPET = "    for word in words:\n        counts[word] += 1"
PRINT_SNIPPET = "    print(result, sep, end)"
SQL_SNIPPET = "    SELECT one FROM two"


def compute_lineage(spark, folder, versions: list[list[str]]):
    base_row = {
        "PostId": 1,
        "PostHistoryTypeId": 5,
        "CreationDate": datetime(2020, 1, 1),
    }
    rows = [
        base_row | {"Id": n, "Text": "\n\nand\n\n".join(v)}
        for n, v in enumerate(versions, 1)
    ]
    write_site_table(folder, POST_HISTORY, rows * 2)
    return analytics.code_block_lineage(spark, str(folder)).select(
        "version",
        "previous_block_no",
        "block_no",
        "change",
        "origin_history_id",
        "origin_block_no",
    )


def test_detects_edits_moves_splits_merges_and_removals(spark, tmp_path):
    versions = [
        [f"{READ_SNIPPET}\n{COUNT_SNIPPET}", PRINT_SNIPPET],
        [PRINT_SNIPPET, f"{READ_SNIPPET}\n{COUNT_SNIPPET}"],
        [PRINT_SNIPPET, READ_SNIPPET, COUNT_SNIPPET],
        [PRINT_SNIPPET.replace("end", "flush"), f"{READ_SNIPPET}\n{COUNT_SNIPPET}"],
        [SQL_SNIPPET, f"{READ_SNIPPET}\n{COUNT_SNIPPET}"],
    ]
    expected = [
        (1, None, 1, "added", 1, 1),
        (1, None, 3, "added", 1, 3),
        (2, 3, 1, "moved", 1, 3),
        (2, 1, 3, "unchanged", 1, 1),
        (3, 1, 1, "unchanged", 1, 3),
        (3, 3, 3, "split", 1, 1),
        (3, 3, 5, "split", 1, 1),
        (4, 1, 1, "edited", 1, 3),
        (4, 3, 3, "merged", 1, 1),
        (4, 5, 3, "merged", 1, 1),
        (5, 1, None, "removed", 1, 3),
        (5, None, 1, "added", 5, 1),
        (5, 3, 3, "unchanged", 1, 1),
    ]
    assert_rows(compute_lineage(spark, tmp_path, versions), expected)


def test_marks_only_reordered_block_as_moved(spark, tmp_path):
    lineage_df = compute_lineage(
        spark,
        tmp_path,
        [
            [READ_SNIPPET, COUNT_SNIPPET, PRINT_SNIPPET, SQL_SNIPPET],
            [SQL_SNIPPET, READ_SNIPPET, COUNT_SNIPPET, PRINT_SNIPPET],
        ],
    )
    expected = [(7, "moved"), (1, "unchanged"), (3, "unchanged"), (5, "unchanged")]
    assert_rows(
        lineage_df.where("version = 2").select("previous_block_no", "change"), expected
    )


def test_links_small_edits_and_rollbacks_but_not_unrelated_symbols(spark, tmp_path):
    snippets = ["print(total)", "print(count)", "}", "+++ ---", "print(count)"]
    expected = [
        (1, None, 1, "added", 1, 1),
        (2, 1, 1, "edited", 1, 1),
        (3, 1, None, "removed", 1, 1),
        (3, None, 1, "added", 3, 1),
        (4, 1, None, "removed", 3, 1),
        (4, None, 1, "added", 4, 1),
        (5, 1, None, "removed", 4, 1),
        (5, None, 1, "restored", 1, 1),
    ]
    assert_rows(
        compute_lineage(spark, tmp_path, [[f"    {snippet}"] for snippet in snippets]),
        expected,
    )


def test_matches_long_blocks_without_exploding_tokens(spark, tmp_path, monkeypatch):
    top, bottom = (
        "\n".join(f"    {name}{n} = {n}" for n in range(300)) for name in "ab"
    )
    materialized_dfs = capture_input_frames(monkeypatch, lineage, "materialize")
    expected = [
        (1, None, 1, "added", 1, 1),
        (2, 1, 1, "split", 1, 1),
        (2, 1, 3, "split", 1, 1),
    ]
    assert_rows(
        compute_lineage(spark, tmp_path, [[f"{top}\n{bottom}"], [top, bottom]]),
        expected,
    )
    assert max(operator_metrics(materialized_dfs[0], "numOutputRows")) <= 10


def test_lineage_covers_all_current_and_previous_blocks(spark, site):
    blocks = (
        run_sql(site, plain_sql(analytics.revision_blocks))
        .filter("kind = 'code'")
        .fetchall()
    )
    versions = run_sql(site, plain_sql(analytics.post_versions)).select(
        "history_id, next_id"
    )
    successors = dict(versions.fetchall())
    changes = analytics.code_block_lineage(spark, site).collect()

    current_keys = {(row.history_id, row.block_no) for row in changes if row.block_no}
    previous_keys = {
        (r.previous_id, r.previous_block_no) for r in changes if r.previous_block_no
    }
    assert current_keys == {block[:2] for block in blocks if block[0] in successors}
    assert previous_keys == {
        block[:2] for block in blocks if successors.get(block[0]) is not None
    }
    added_keys = {
        (row.history_id, row.block_no) for row in changes if row.change == "added"
    }
    assert {
        (row.origin_history_id, row.origin_block_no) for row in changes
    } == added_keys
