-- The title, body and tags of every post at the start of 2019.
WITH changes AS (
    SELECT
        *,
        post_history_type_id % 3 AS field,
        row_number() OVER (PARTITION BY post_id, field ORDER BY creation_date DESC, id DESC) AS age
    FROM (SELECT DISTINCT * FROM site_post_history)
    WHERE post_history_type_id BETWEEN 1 AND 9 AND creation_date <= TIMESTAMP '2019-01-01'
)
SELECT
    post_id,
    max(text) FILTER (age = 1 AND field = 1) AS title,
    max(text) FILTER (age = 1 AND field = 2) AS body,
    max(text) FILTER (age = 1 AND field = 0) AS tags,
    count(*) AS n_changes,
    max(creation_date) AS changed_at
FROM changes
GROUP BY post_id
