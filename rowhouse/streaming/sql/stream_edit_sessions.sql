-- Each user's sessions of writing and editing, which end at a gap of more than 30 minutes.
WITH changes AS (
    SELECT
        *,
        creation_date > lag(creation_date) OVER (PARTITION BY user_id ORDER BY creation_date)
            + INTERVAL 30 MINUTE AS follows_gap
    FROM (SELECT DISTINCT * FROM site_post_history)
    WHERE post_history_type_id BETWEEN 1 AND 9 AND user_id IS NOT NULL AND creation_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY user_id ORDER BY creation_date) AS gaps
    FROM changes
)
SELECT
    user_id,
    min(creation_date) AS started_at,
    max(creation_date) AS ended_at,
    count(*) AS n_changes,
    count(DISTINCT post_id) AS n_posts
FROM numbered
GROUP BY user_id, gaps
