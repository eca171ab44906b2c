-- Each post's up and down votes per day, with its running score and peak.
WITH daily AS (
    SELECT
        post_id,
        creation_date::DATE AS day,
        count(*) FILTER (vote_type_id = 2) AS n_up,
        count(*) FILTER (vote_type_id = 3) AS n_down
    FROM (SELECT DISTINCT * FROM site_votes)
    WHERE vote_type_id IN (2, 3) AND creation_date IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT *, (sum(n_up - n_down) OVER (PARTITION BY post_id ORDER BY day))::BIGINT AS score
    FROM daily
)
SELECT *, max(score) OVER (PARTITION BY post_id ORDER BY day) AS peak_score FROM scored
