-- The stretches of ids that lie between the ids of the four largest tables.
WITH ids(table_name, id) AS (
    SELECT 'site_posts', id FROM site_posts
    UNION SELECT 'site_post_history', id FROM site_post_history
    UNION SELECT 'site_comments', id FROM site_comments
    UNION SELECT 'site_votes', id FROM site_votes
)
SELECT table_name, below + 1 AS gap_start, id - 1 AS gap_end, id - 1 - below AS n_missing
FROM (SELECT *, lag(id) OVER (PARTITION BY table_name ORDER BY id) AS below FROM ids)
WHERE below + 1 < id
