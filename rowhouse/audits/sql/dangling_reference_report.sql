-- How many post and user ids in each foreign key column point at nothing.
WITH keys(table_name, column_name, target, cells) AS (
    SELECT 'site_posts', 'accepted_answer_id', 'post', list(DISTINCT [id, accepted_answer_id])
    FROM site_posts
    UNION ALL
    SELECT 'site_posts', 'parent_id', 'post', list(DISTINCT [id, parent_id])
    FROM site_posts
    UNION ALL
    SELECT 'site_comments', 'post_id', 'post', list(DISTINCT [id, post_id])
    FROM site_comments
    UNION ALL
    SELECT 'site_post_history', 'post_id', 'post', list(DISTINCT [id, post_id])
    FROM site_post_history
    UNION ALL
    SELECT 'site_votes', 'post_id', 'post', list(DISTINCT [id, post_id])
    FROM site_votes
    UNION ALL
    SELECT 'site_post_links', 'post_id', 'post', list(DISTINCT [id, post_id])
    FROM site_post_links
    UNION ALL
    SELECT 'site_post_links', 'related_post_id', 'post', list(DISTINCT [id, related_post_id])
    FROM site_post_links
    UNION ALL
    SELECT 'site_tags', 'excerpt_post_id', 'post', list(DISTINCT [id, excerpt_post_id])
    FROM site_tags
    UNION ALL
    SELECT 'site_tags', 'wiki_post_id', 'post', list(DISTINCT [id, wiki_post_id])
    FROM site_tags
    UNION ALL
    SELECT 'site_posts', 'owner_user_id', 'user', list(DISTINCT [id, owner_user_id])
    FROM site_posts
    UNION ALL
    SELECT 'site_posts', 'last_editor_user_id', 'user', list(DISTINCT [id, last_editor_user_id])
    FROM site_posts
    UNION ALL
    SELECT 'site_comments', 'user_id', 'user', list(DISTINCT [id, user_id])
    FROM site_comments
    UNION ALL
    SELECT 'site_post_history', 'user_id', 'user', list(DISTINCT [id, user_id])
    FROM site_post_history
    UNION ALL
    SELECT 'site_votes', 'user_id', 'user', list(DISTINCT [id, user_id])
    FROM site_votes
    UNION ALL
    SELECT 'site_badges', 'user_id', 'user', list(DISTINCT [id, user_id])
    FROM site_badges
), uses AS (
    SELECT table_name, column_name, target, unnest(coalesce(cells, [NULL]))[2] AS id FROM keys
), ids AS (
    SELECT 'post' AS target, id FROM site_posts UNION SELECT 'user', id FROM site_users
)
SELECT
    table_name,
    column_name,
    count(uses.id) AS n_references,
    count(uses.id) FILTER (ids.id IS NULL) AS n_dangling,
    count(DISTINCT uses.id) FILTER (ids.id IS NULL) AS n_missing_ids
FROM uses LEFT JOIN ids ON ids.target = uses.target AND ids.id = uses.id
GROUP BY ALL
