"""Entry points that build the reports and derived tables from a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowhouse.analytics import (
    content,
    labelled,
    lineage,
    links,
    moderation,
    posts,
    revisions,
    tags,
    users,
)
from rowhouse.schemas import (
    BADGES,
    COMMENTS,
    POST_HISTORY,
    POST_LINKS,
    POSTS,
    TAGS,
    USERS,
    VOTES,
)
from rowhouse.sinks.dataset import Dataset
from rowhouse.sources.data_folder import (
    read_dump_lines,
    read_site_table,
    read_site_tables,
)

DEFAULT_AS_OF_TIME = datetime(2019, 1, 1)


def post_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize post counts and scores by post type from the raw dump.

    Valid records are parsed directly from the dump lines, so no prior load is required.
    """
    return labelled.summarize_dump_post_types(read_dump_lines(spark, data_dir, POSTS))


def monthly_vote_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize votes by month and vote type."""
    return labelled.summarize_monthly_votes(read_site_table(spark, data_dir, VOTES))


def history_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize history events by history type and post type.

    Each row has event, post and user counts and the first and last event timestamps.
    """
    return labelled.summarize_history_by_post_type(
        *read_site_tables(spark, data_dir, POST_HISTORY, POSTS)
    )


def post_tag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the bridge table between posts and tags.

    Posts store their tags in a single string, which cannot be used as a join key.
    """
    df = tags.post_tags(*read_site_tables(spark, data_dir, POSTS, TAGS))
    return Dataset.fresh(spark).save("post_tags", df)


def tag_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's monthly share of new questions."""
    return tags.compute_monthly_trends(read_site_table(spark, data_dir, POSTS))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence statistics for tag pairs.

    ``lift`` is the ratio of observed co-occurrence to that expected by chance, which distinguishes
    related tags from merely popular ones.
    """
    return tags.compute_cooccurrence(read_site_table(spark, data_dir, POSTS))


def top_answerers_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by answer score for each tag."""
    return tags.rank_top_answerers(*read_site_tables(spark, data_dir, POSTS, USERS))


def question_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the answers and comments for each question."""
    return posts.summarize_question_threads(
        *read_site_tables(spark, data_dir, POSTS, COMMENTS)
    )


def post_score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's running score by day.

    A dump contains only the final score, so the history is reconstructed from the votes.
    """
    return posts.build_score_timeline(read_site_table(spark, data_dir, VOTES))


def linked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links in posts and comments by host."""
    return posts.count_links_by_host(
        *read_site_tables(spark, data_dir, POSTS, COMMENTS)
    )


def approx_hot_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which posts account for at least 0.1% of all votes, comments and history rows."""
    return posts.find_hot_posts(
        *read_site_tables(spark, data_dir, VOTES, COMMENTS, POST_HISTORY)
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's posts, comments, edits and badges."""
    tables = read_site_tables(
        spark, data_dir, USERS, POSTS, COMMENTS, POST_HISTORY, BADGES
    )
    return users.summarize_activity(*tables)


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention for each sign-up month cohort."""
    return users.compute_cohort_retention(
        *read_site_tables(spark, data_dir, USERS, POSTS, COMMENTS)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day active user counts."""
    return users.estimate_active_users(
        *read_site_tables(spark, data_dir, POSTS, COMMENTS, POST_HISTORY)
    )


def post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the numbered chain of each post's body versions.

    The history is a flat log. The chain adds the previous and next versions and a validity period.
    """
    df = revisions.post_versions(read_site_table(spark, data_dir, POST_HISTORY))
    return Dataset.fresh(spark).save("post_versions", df)


def posts_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return each post's title, body and tags as of ``moment``.

    This enables point-in-time analysis without a dump from that date.
    """
    return revisions.get_posts_as_of(
        read_site_table(spark, data_dir, POST_HISTORY), moment
    )


def revision_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the text and code blocks of every body revision.

    Code and prose evolve differently, so most edit analyses start by separating them.
    """
    df = revisions.revision_blocks(read_site_table(spark, data_dir, POST_HISTORY))
    return Dataset.fresh(spark).save("revision_blocks", df)


def revision_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines added and removed by each body edit."""
    return revisions.count_line_changes(read_site_table(spark, data_dir, POST_HISTORY))


def code_block_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each code block's origin and its changes across versions."""
    return lineage.build_code_block_lineage(
        read_site_table(spark, data_dir, POST_HISTORY)
    )


def code_clones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code blocks duplicated across posts and the post where each first appeared."""
    return content.find_code_clones(read_site_table(spark, data_dir, POST_HISTORY))


def post_line_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision, author and licence of each post line, for attribution on reuse."""
    return content.attribute_lines_to_versions(
        read_site_table(spark, data_dir, POST_HISTORY)
    )


def post_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each post was closed, deleted, locked or protected."""
    return moderation.build_status_periods(
        read_site_table(spark, data_dir, POST_HISTORY)
    )


def post_url_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every URL that each post has contained and whether it is still present."""
    return content.compute_url_lifetimes(read_site_table(spark, data_dir, POST_HISTORY))


def tag_edit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often edits added or removed each tag."""
    return content.summarize_tag_edits(read_site_table(spark, data_dir, POST_HISTORY))


def comment_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each comment to the post version current at the time and to the next edit.

    A short ``ms_to_next`` suggests that the comment prompted the edit.
    """
    return revisions.match_comments_to_versions(
        *read_site_tables(spark, data_dir, COMMENTS, POST_HISTORY)
    )


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each question marked as a duplicate to its original.

    A duplicate's target may itself be a duplicate, so the chain is followed to its root.
    """
    return links.resolve_duplicate_roots(read_site_table(spark, data_dir, POST_LINKS))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the post link graph."""
    return links.find_connected_components(read_site_table(spark, data_dir, POST_LINKS))


def post_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the post link graph.

    The highest-ranked posts are the site's canonical posts.
    """
    return links.compute_pagerank(read_site_table(spark, data_dir, POST_LINKS))
