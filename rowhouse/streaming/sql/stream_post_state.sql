-- The latest title, body and tags of every post.
WITH changes AS (
    SELECT
        *,
        post_history_type_id % 3 AS field,
        row_number() OVER (PARTITION BY post_id, field ORDER BY creation_date DESC, id DESC) AS age
    FROM (SELECT DISTINCT * FROM site_post_history)
    WHERE post_history_type_id BETWEEN 1 AND 9 AND creation_date IS NOT NULL
)
SELECT
    post_id,
    max(id) FILTER (field = 1) AS title_history_id,
    max(text) FILTER (field = 1) AS title,
    max(id) FILTER (field = 2) AS body_history_id,
    max(text) FILTER (field = 2) AS body,
    max(id) FILTER (field = 0) AS tags_history_id,
    max(text) FILTER (field = 0) AS tags
FROM changes
WHERE age = 1
GROUP BY post_id
