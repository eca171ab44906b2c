-- The lines that each body edit kept, added and removed.
WITH versions AS (
    SELECT DISTINCT * FROM site_post_history
    WHERE post_history_type_id IN (2, 5, 8) AND creation_date IS NOT NULL
), edits AS (
    SELECT id, post_id, lag(id) OVER (PARTITION BY post_id ORDER BY creation_date, id) AS previous_id
    FROM versions
), counts AS (
    SELECT id, line, count(*) AS n
    FROM (SELECT id, unnest(regexp_split_to_array(text, '\r?\n')) AS line FROM versions)
    WHERE line <> ''
    GROUP BY ALL
), measured AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(least(a.n, b.n)), 0)::BIGINT
            FROM counts a JOIN counts b USING (line)
            WHERE a.id = e.id AND b.id = e.previous_id
        ) AS n_kept,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM counts c WHERE c.id = e.id) AS n_new,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM counts c WHERE c.id = e.previous_id) AS n_old
    FROM edits e
    WHERE previous_id IS NOT NULL
)
SELECT
    id AS history_id,
    post_id,
    previous_id,
    n_kept,
    n_new - n_kept AS n_added,
    n_old - n_kept AS n_removed
FROM measured
