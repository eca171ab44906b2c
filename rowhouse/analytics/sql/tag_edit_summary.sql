-- How often edits add each tag to a post or take it off.
WITH versions AS (
    SELECT
        *,
        list_distinct(regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '<([^<>]+)>', 1
        )) AS new_tags
    FROM (SELECT DISTINCT * FROM site_post_history)
    WHERE post_history_type_id IN (3, 6, 9) AND creation_date IS NOT NULL
), edits AS (
    SELECT *, lag(new_tags) OVER (PARTITION BY post_id ORDER BY creation_date, id) AS old_tags
    FROM versions
    QUALIFY old_tags IS NOT NULL
)
SELECT
    tag,
    count(*) FILTER (list_contains(new_tags, tag)) AS n_added,
    count(*) FILTER (list_contains(old_tags, tag)) AS n_removed,
    count(DISTINCT post_id) AS n_posts
FROM (SELECT *, unnest(old_tags || new_tags) AS tag FROM edits)
WHERE list_contains(new_tags, tag) <> list_contains(old_tags, tag)
GROUP BY tag
