-- The web hosts that bodies and comments link to.
WITH texts AS (
    SELECT DISTINCT true AS in_post, id, id AS post_id, body AS text FROM site_posts
    UNION ALL
    SELECT DISTINCT false, id, post_id, text FROM site_comments
), links AS (
    SELECT
        in_post,
        post_id,
        unnest(regexp_extract_all(text, '[hH][tT][tT][pP][sS]?://([A-Za-z0-9.-]+)', 1)) AS link
    FROM texts
)
SELECT
    regexp_replace(rtrim(lower(link), '.'), '^www\.', '') AS host,
    count(*) FILTER (in_post) AS n_post_links,
    count(*) FILTER (NOT in_post) AS n_comment_links,
    count(DISTINCT post_id) AS n_posts
FROM links
GROUP BY host
HAVING host <> ''
