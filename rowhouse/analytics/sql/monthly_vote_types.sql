-- Votes per month and vote type.
WITH labels(vote_type_id, label) AS (
    VALUES
        (1, 'AcceptedByOriginator'), (2, 'UpMod'), (3, 'DownMod'), (4, 'Offensive'),
        (5, 'Favorite'), (6, 'Close'), (7, 'Reopen'), (8, 'BountyStart'), (9, 'BountyClose'),
        (10, 'Deletion'), (11, 'Undeletion'), (12, 'Spam'), (15, 'ModeratorReview'),
        (16, 'ApproveEditSuggestion')
)
SELECT
    date_trunc('month', creation_date)::DATE AS month,
    coalesce(label, 'Unknown') AS vote_type,
    count(*) AS n_votes,
    count(DISTINCT post_id) AS n_posts,
    coalesce(sum(bounty_amount), 0)::BIGINT AS bounty_total
FROM (SELECT DISTINCT * FROM site_votes) LEFT JOIN labels USING (vote_type_id)
WHERE creation_date IS NOT NULL
GROUP BY ALL
