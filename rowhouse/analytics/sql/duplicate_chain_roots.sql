-- The end of each duplicate's chain, found by walking backwards from the originals.
WITH RECURSIVE targets AS (
    SELECT post_id, arg_max(related_post_id, id) AS target_id
    FROM site_post_links
    WHERE link_type_id = 3 AND post_id <> related_post_id
    GROUP BY post_id
), resolved AS (
    SELECT post_id, target_id AS root_id, 1::BIGINT AS n_hops
    FROM targets
    WHERE target_id NOT IN (SELECT post_id FROM targets)
    UNION ALL
    SELECT t.post_id, r.root_id, r.n_hops + 1
    FROM targets t JOIN resolved r ON r.post_id = t.target_id
)
SELECT * FROM targets LEFT JOIN resolved USING (post_id)
