-- The web addresses in each post's body versions.
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY creation_date DESC, id DESC) AS age
    FROM (SELECT DISTINCT * FROM site_post_history)
    WHERE post_history_type_id IN (2, 5, 8) AND creation_date IS NOT NULL
), mentions AS (
    SELECT
        *,
        unnest(list_distinct(regexp_extract_all(
            text, '[hH][tT][tT][pP][sS]?://[\w\-.~:/?#@!$&+,;=%]*[\w\-~/#=]'
        ))) AS url
    FROM versions
)
SELECT
    post_id,
    url,
    count(*) AS n_versions,
    arg_max(id, age) AS first_history_id,
    min(creation_date) AS added_at,
    arg_min(id, age) AS last_history_id,
    min(age) = 1 AS is_current
FROM mentions
GROUP BY ALL
