-- A post's events of one status, cut after each ending one. A stretch with a start is a period.
WITH statuses (status, starting, ending) AS (
    VALUES ('closed', 10, 11), ('deleted', 12, 13), ('locked', 14, 15), ('protected', 19, 20)
), events AS (
    SELECT DISTINCT id, post_id, status, creation_date, post_history_type_id = ending AS is_end
    FROM site_post_history JOIN statuses ON post_history_type_id IN (starting, ending)
    WHERE creation_date IS NOT NULL
), stretches AS (
    SELECT
        *,
        count(*) FILTER (is_end) OVER (PARTITION BY post_id, status ORDER BY creation_date, id)
            - is_end::int AS stretch
    FROM events
)
SELECT
    first(id ORDER BY creation_date, id) AS start_history_id,
    post_id,
    status,
    min(creation_date) AS started_at,
    max(id) FILTER (is_end) AS end_history_id,
    max(creation_date) FILTER (is_end) AS ended_at
FROM stretches
GROUP BY post_id, status, stretch
HAVING NOT bool_and(is_end)
