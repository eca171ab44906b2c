"""Content analysis of post versions: code clones, line attribution, URLs and tag edits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowhouse.analytics.revisions import IS_VERSION, build_version_chain
from rowhouse.functions import markdown
from rowhouse.functions.fingerprints import text_digest
from rowhouse.functions.text import extract_tags, extract_urls
from rowhouse.operators.frames import summarize
from rowhouse.operators.skew import lookup_join


def find_code_clones(history: DataFrame) -> DataFrame:
    """Find code blocks used in multiple posts, ignoring whitespace, and their first occurrence.

    Blocks are grouped by their SHA-256 ``fingerprint``, which avoids pairwise comparisons and
    shuffling the code. The ``first_`` columns locate the code in ``revision_blocks``. Short
    snippets, such as a single import, can match by coincidence; use ``n_chars`` to filter them out.
    """
    blocks = history.where(IS_VERSION).selectExpr(
        "id",
        "post_id",
        "creation_date",
        f"posexplode({markdown.extract_blocks('text')}) AS (place, block)",
    )
    code_blocks = blocks.where("block.kind = 'code'").selectExpr(
        "post_id",
        "struct(creation_date, id, place + 1L AS block_no, post_id) AS use",
        r"regexp_replace(block.content, '[ \t\r\n]+', '') AS code",
    )
    fingerprint_stats = summarize(
        code_blocks,
        ["sha2(code, 256) AS fingerprint", "bigint(length(code)) AS n_chars"],
        "count(DISTINCT post_id) AS n_posts",
        "min(use) AS first_use",
    )
    return fingerprint_stats.where("n_posts > 1").selectExpr(
        "fingerprint",
        "n_chars",
        "n_posts",
        "first_use.post_id AS first_post_id",
        "first_use.id AS first_history_id",
        "first_use.block_no AS first_block_no",
        "first_use.creation_date AS first_used_at",
    )


def attribute_lines_to_versions(history: DataFrame) -> DataFrame:
    """Attribute each non-empty line of a post's latest version to the version that introduced it.

    Matching ignores leading and trailing spaces and tabs, so moving, indenting or restoring a line
    preserves its attribution. For earlier versions, line digests are shuffled instead of the text.
    """

    def explode_non_empty_lines(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", f"posexplode({markdown.lines('text')}) AS (place, line)")
            .selectExpr("*", r"btrim(line, ' \t') AS bare")
            .where("bare != ''")
            .selectExpr("*", f"{text_digest('bare')} AS digest")
        )

    versions = history.where(IS_VERSION)
    attribution_expr = "struct(creation_date, id AS history_id, user_id, user_display_name, content_license)"
    attributions = summarize(
        explode_non_empty_lines(versions),
        ["post_id", "digest"],
        f"min({attribution_expr}) AS credit",
    )
    latest_versions = summarize(
        versions, ["post_id"], "max(struct(creation_date, id, text)).text AS text"
    )
    attributed_lines = explode_non_empty_lines(latest_versions).join(
        attributions, ["post_id", "digest"]
    )
    columns = (
        "post_id",
        "place + 1L AS line_no",
        "line",
        "credit.* EXCEPT (creation_date)",
    )
    return attributed_lines.selectExpr(*columns)


def compute_url_lifetimes(history: DataFrame) -> DataFrame:
    """Return when each URL first appeared in each post and whether the latest version has it.

    URLs are extracted before deduplication to avoid shuffling the text.
    """
    versions = history.where(IS_VERSION).selectExpr(
        "*", "struct(creation_date, id) AS version"
    )
    version_urls = versions.selectExpr(
        "post_id", "version", f"explode({extract_urls('text')}) AS url"
    )
    lifetimes = summarize(
        version_urls.distinct(),
        ["post_id", "url"],
        "count(*) AS n_versions",
        "min(version) AS earliest",
        "max(version) AS latest",
    )
    latest_versions = summarize(versions, ["post_id"], "max(version) AS current")
    return lookup_join(
        lifetimes, latest_versions, "post_id", key_sample=versions
    ).selectExpr(
        "post_id",
        "url",
        "n_versions",
        "earliest.id AS first_history_id",
        "earliest.creation_date AS added_at",
        "latest.id AS last_history_id",
        "latest = current AS is_current",
    )


def summarize_tag_edits(history: DataFrame) -> DataFrame:
    """Count the edits that added or removed each tag, and the distinct posts affected."""
    tag_versions = build_version_chain(
        history, "coalesce(text, '') AS tags", field="tags"
    )
    tag_sets = tag_versions.where("previous IS NOT NULL").selectExpr(
        "post_id",
        f"{extract_tags('previous.tags')} AS before",
        f"{extract_tags('this.tags')} AS after",
    )
    diff_expr = "stack(2, true, array_except(after, before), false, array_except(before, after))"
    changes = tag_sets.selectExpr("post_id", f"{diff_expr} AS (is_added, names)")
    return summarize(
        changes.selectExpr("post_id", "is_added", "explode(names) AS tag"),
        ["tag"],
        "count_if(is_added) AS n_added",
        "count_if(NOT is_added) AS n_removed",
        "count(DISTINCT post_id) AS n_posts",
    )
