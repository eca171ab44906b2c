-- One row per post and tag, tied to the tag list.
WITH uses AS (
    SELECT DISTINCT
        id AS post_id,
        unnest(list_distinct(regexp_extract_all(
            translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '<([^<>]+)>', 1
        ))) AS tag
    FROM site_posts
)
SELECT post_id, tag, min(t.id) AS tag_id
FROM uses
LEFT JOIN site_tags t
    ON tag = translate(t.tag_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
