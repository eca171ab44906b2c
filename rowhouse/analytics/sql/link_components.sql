-- The least post that each linked post can reach, and how many posts share it.
WITH RECURSIVE edges AS (
    SELECT post_id AS a, related_post_id AS b FROM site_post_links
    UNION
    SELECT related_post_id, post_id FROM site_post_links
), reach AS (
    SELECT a AS post_id, a AS reached FROM edges GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, reached FROM reach JOIN edges ON a = post_id WHERE reached < b
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT post_id, min(reached) AS component_id FROM reach GROUP BY post_id)
