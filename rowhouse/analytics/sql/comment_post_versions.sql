-- The version that each comment was written about, and the one that followed.
WITH versions AS (
    SELECT DISTINCT * FROM site_post_history
    WHERE post_history_type_id IN (2, 5, 8) AND creation_date IS NOT NULL
)
SELECT
    c.id AS comment_id,
    c.post_id,
    last(v.id ORDER BY v.creation_date, v.id)
        FILTER (v.creation_date <= c.creation_date) AS seen_history_id,
    first(v.id ORDER BY v.creation_date, v.id)
        FILTER (v.creation_date > c.creation_date) AS next_history_id,
    min(epoch_us(v.creation_date) - epoch_us(c.creation_date))
        FILTER (v.creation_date > c.creation_date) // 1000 AS ms_to_next
FROM site_comments c LEFT JOIN versions v USING (post_id)
GROUP BY c.id, c.post_id
