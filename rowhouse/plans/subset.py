"""Extract a self-contained subset of a loaded dataset for a single tag."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from rowhouse.concurrency import run_concurrently
from rowhouse.functions.sql import quote
from rowhouse.functions.text import extract_tags
from rowhouse.lookups import ANSWER, QUESTION
from rowhouse.operators.frames import summarize, union_all
from rowhouse.operators.skew import lookup_join
from rowhouse.plans.export import export_table
from rowhouse.schemas import (
    BADGES,
    COMMENTS,
    POST_HISTORY,
    POST_LINKS,
    POSTS,
    USERS,
    VOTES,
    TableSchema,
)
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import materialize, scratch_folder

SUBSET_SCHEMAS = (POSTS, COMMENTS, POST_HISTORY, VOTES, POST_LINKS, USERS, BADGES)


def most_used_tag(posts: DataFrame) -> str | None:
    """Return the tag with the most questions (ties broken by name), or None if there are no tags."""
    questions = (
        posts.where(f"post_type_id = {QUESTION}").select("id", "tags").distinct()
    )
    tag_counts = summarize(
        questions.selectExpr(f"explode({extract_tags()}) AS tag"),
        ["tag"],
        "count(*) AS n",
    )
    return tag_counts.selectExpr("min(struct(-n, tag)).tag").collect()[0][0]


def export_tag_subset(
    tables: Mapping[str, DataFrame], tag: str | None, folder: Location
) -> dict[str, list[Location]]:
    """Export the tag's questions, their answers, all related rows and the users involved.

    ``tables`` maps the names in ``SUBSET_SCHEMAS`` to loaded tables. Returns the files written for
    each. The selected post and user IDs are materialized once to get accurate size statistics:
    small ID sets are broadcast, and otherwise the hot keys of each semi-join are salted.
    """
    with scratch_folder(folder.spark) as scratch:

        def filter_table(
            schema: TableSchema, join_key: str, ids: DataFrame
        ) -> DataFrame:
            return _filter_by_ids(tables[schema.name], join_key, ids)

        post_ids = materialize(_thread_ids(tables[POSTS.name], tag), scratch)
        posts = filter_table(POSTS, "id", post_ids)
        events = {
            s: filter_table(s, "post_id", post_ids)
            for s in (COMMENTS, POST_HISTORY, VOTES)
        }

        user_refs = [
            posts.selectExpr("explode(array(owner_user_id, last_editor_user_id)) AS id")
        ]
        user_refs += [df.selectExpr("user_id AS id") for df in events.values()]
        existing_user_ids = tables[USERS.name].select("id").distinct()
        user_ids = materialize(
            union_all(user_refs).distinct().join(existing_user_ids, "id"), scratch
        )

        links = filter_table(POST_LINKS, "post_id", post_ids)
        subset = events | {
            POSTS: posts,
            POST_LINKS: _filter_by_ids(links, "related_post_id", post_ids),
            USERS: filter_table(USERS, "id", user_ids),
            BADGES: filter_table(BADGES, "user_id", user_ids),
        }
        exports = (
            partial(export_table, subset[s].distinct(), s, folder)
            for s in SUBSET_SCHEMAS
        )
        return dict(
            zip(
                (s.name for s in SUBSET_SCHEMAS),
                run_concurrently(folder.spark, exports),
            )
        )


def _thread_ids(posts: DataFrame, tag: str | None) -> DataFrame:
    has_tag = (
        "false" if tag is None else f"array_contains({extract_tags()}, {quote(tag)})"
    )
    questions = (
        posts.where(f"post_type_id = {QUESTION} AND {has_tag}").select("id").distinct()
    )
    answers = _filter_by_ids(
        posts.where(f"post_type_id = {ANSWER}"), "parent_id", questions
    )
    return questions.union(answers.select("id")).distinct()


def _filter_by_ids(df: DataFrame, join_key: str, ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``ids`` on ``join_key``, preserving column order."""
    return lookup_join(df, ids.toDF(join_key), join_key, "left_semi").select(df.columns)
