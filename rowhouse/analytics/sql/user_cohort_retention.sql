-- The share of each sign-up month's users who post or comment in each later month.
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT DISTINCT id AS user_id, date_trunc('month', creation_date)::DATE AS cohort
        FROM site_users
    )
), activity AS (
    SELECT owner_user_id AS user_id, creation_date FROM site_posts
    UNION ALL
    SELECT user_id, creation_date FROM site_comments
)
SELECT
    cohort,
    date_diff('month', cohort, creation_date::DATE) AS months_since,
    count(DISTINCT user_id) AS n_active,
    cohort_size,
    n_active / cohort_size AS retention
FROM activity JOIN cohorts USING (user_id)
WHERE creation_date >= cohort
GROUP BY cohort, months_since, cohort_size
