-- Each question with its answers and comments summed up.
WITH posts AS (
    SELECT DISTINCT * FROM site_posts
), answers AS (
    SELECT * FROM posts WHERE post_type_id = 2
), members AS (
    SELECT id AS thread, id, owner_user_id FROM posts WHERE post_type_id = 1
    UNION ALL
    SELECT parent_id, id, owner_user_id FROM answers
), remarks AS (
    SELECT DISTINCT m.thread, c.id, c.user_id FROM site_comments c JOIN members m ON m.id = c.post_id
), people AS (
    SELECT thread, user_id FROM remarks UNION SELECT thread, owner_user_id FROM members
)
SELECT
    q.id AS question_id,
    (SELECT count(*) FROM answers a WHERE a.parent_id = q.id) AS n_answers,
    (SELECT count(*) FROM remarks WHERE thread = q.id) AS n_comments,
    (SELECT count(user_id) FROM people WHERE thread = q.id) AS n_users,
    floor((
        (SELECT min(epoch_us(a.creation_date)) FROM answers a WHERE a.parent_id = q.id)
        - epoch_us(q.creation_date)
    ) * 0.001)::BIGINT AS first_answer_ms,
    (
        SELECT first(a.id ORDER BY a.score DESC NULLS LAST, a.id)
        FROM answers a WHERE a.parent_id = q.id
    ) AS best_answer_id,
    EXISTS (FROM answers a WHERE a.parent_id = q.id AND a.id = q.accepted_answer_id) AS has_accepted
FROM posts q
WHERE q.post_type_id = 1
