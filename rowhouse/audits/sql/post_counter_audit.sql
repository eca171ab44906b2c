-- The counters on posts that a recount contradicts.
WITH posts AS (
    SELECT DISTINCT * FROM site_posts
), counters(post_id, counter, stored, recounted) AS (
    SELECT id, 'score', score, (
        SELECT count(DISTINCT v.id) FILTER (vote_type_id = 2)
            - count(DISTINCT v.id) FILTER (vote_type_id = 3)
        FROM site_votes v WHERE v.post_id = p.id
    )
    FROM posts p
    UNION ALL
    SELECT id, 'comment_count', comment_count, (
        SELECT count(DISTINCT c.id) FROM site_comments c WHERE c.post_id = p.id
    )
    FROM posts p
    UNION ALL
    SELECT id, 'answer_count', answer_count, (
        SELECT count(*) FROM posts a WHERE a.post_type_id = 2 AND a.parent_id = p.id
    )
    FROM posts p
    WHERE post_type_id = 1
)
SELECT * FROM counters WHERE stored IS DISTINCT FROM recounted
