-- The numbered chain of each post's body versions.
WITH versions AS (
    SELECT DISTINCT * FROM site_post_history
    WHERE post_history_type_id IN (2, 5, 8) AND creation_date IS NOT NULL
)
SELECT
    id AS history_id,
    post_id,
    row_number() OVER in_order AS version,
    lag(id) OVER in_order AS previous_id,
    lead(id) OVER in_order AS next_id,
    creation_date AS valid_from,
    lead(creation_date) OVER in_order AS valid_to,
    if(previous_id IS NULL, NULL, text IS DISTINCT FROM lag(text) OVER in_order) AS text_changed
FROM versions
WINDOW in_order AS (PARTITION BY post_id ORDER BY creation_date, id)
