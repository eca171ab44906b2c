-- The titles and tags on posts that differ from the latest history row for that field.
WITH fields AS (
    SELECT id AS post_id, 'title' AS field, title AS stored FROM site_posts
    UNION
    SELECT id, 'tags', tags FROM site_posts
), latest AS (
    SELECT post_id, if(post_history_type_id IN (1, 4, 7), 'title', 'tags') AS field, id, text
    FROM site_post_history
    WHERE post_history_type_id IN (1, 4, 7, 3, 6, 9) AND creation_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id, field ORDER BY creation_date DESC, id DESC) = 1
)
SELECT post_id, field, stored, text AS in_history, id AS history_id
FROM fields LEFT JOIN latest USING (post_id, field)
WHERE stored IS DISTINCT FROM text
