-- Each user's posts, comments, edits and badges.
WITH posts AS (
    SELECT
        owner_user_id AS user_id,
        count(*) FILTER (post_type_id = 1) AS n_questions,
        count(*) FILTER (post_type_id = 2) AS n_answers,
        sum(score)::BIGINT AS score,
        max(creation_date) AS last_at
    FROM (SELECT DISTINCT * FROM site_posts)
    WHERE post_type_id IN (1, 2)
    GROUP BY ALL
), comments AS (
    SELECT user_id, count(DISTINCT id) AS n, max(creation_date) AS last_at
    FROM site_comments
    GROUP BY ALL
), edits AS (
    SELECT user_id, count(DISTINCT id) AS n, max(creation_date) AS last_at
    FROM site_post_history
    WHERE post_history_type_id BETWEEN 4 AND 9
    GROUP BY ALL
), badges AS (
    SELECT user_id, count(DISTINCT id) AS n, count(DISTINCT id) FILTER (tag_based) AS n_tag_based
    FROM site_badges
    GROUP BY ALL
)
SELECT
    user_id,
    coalesce(posts.n_questions, 0) AS n_questions,
    coalesce(posts.n_answers, 0) AS n_answers,
    coalesce(posts.score, 0) AS post_score,
    coalesce(comments.n, 0) AS n_comments,
    coalesce(edits.n, 0) AS n_edits,
    coalesce(badges.n, 0) AS n_badges,
    coalesce(badges.n_tag_based, 0) AS n_tag_badges,
    greatest(posts.last_at, comments.last_at, edits.last_at) AS last_active_at
FROM (SELECT DISTINCT id AS user_id FROM site_users)
LEFT JOIN posts USING (user_id)
LEFT JOIN comments USING (user_id)
LEFT JOIN edits USING (user_id)
LEFT JOIN badges USING (user_id)
