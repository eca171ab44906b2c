-- The outcome of writing the votes to an absent table, an empty one and a filled one.
WITH attempts(target, rows_before) AS (
    VALUES ('absent', 0), ('empty', 0), ('again', (SELECT count(*) FROM site_votes))
)
SELECT
    target,
    if(rows_before = 0, 'written', 'refused') AS outcome,
    rows_before,
    (SELECT count(*) FROM site_votes) AS rows_after,
    (SELECT count(DISTINCT id) FROM site_votes) AS ids_after
FROM attempts
