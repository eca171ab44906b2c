-- The vote totals of each day.
SELECT
    creation_date::DATE AS day,
    count(*) AS n_votes,
    count(*) FILTER (vote_type_id = 2) AS n_up,
    count(*) FILTER (vote_type_id = 3) AS n_down,
    coalesce(sum(bounty_amount) FILTER (vote_type_id = 8), 0)::BIGINT AS bounty_total
FROM (SELECT DISTINCT * FROM site_votes)
WHERE creation_date IS NOT NULL
GROUP BY ALL
