-- The ids that each table contributes to the subset of the most used tag.
WITH uses AS (
    SELECT DISTINCT
        id,
        unnest(list_distinct(regexp_extract_all(
            translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '<([^<>]+)>', 1
        ))) AS tag
    FROM site_posts
    WHERE post_type_id = 1
), chosen AS (
    SELECT tag FROM uses GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1
), questions AS (
    SELECT id FROM uses JOIN chosen USING (tag)
), posts AS (
    FROM site_posts
    WHERE id IN (FROM questions) OR (post_type_id = 2 AND parent_id IN (FROM questions))
), comments AS (
    FROM site_comments WHERE post_id IN (SELECT id FROM posts)
), history AS (
    FROM site_post_history WHERE post_id IN (SELECT id FROM posts)
), votes AS (
    FROM site_votes WHERE post_id IN (SELECT id FROM posts)
), links AS (
    FROM site_post_links
    WHERE post_id IN (SELECT id FROM posts) AND related_post_id IN (SELECT id FROM posts)
), users AS (
    FROM site_users
    WHERE id IN (
        SELECT owner_user_id FROM posts
        UNION SELECT last_editor_user_id FROM posts
        UNION SELECT user_id FROM comments
        UNION SELECT user_id FROM history
        UNION SELECT user_id FROM votes
    )
), badges AS (
    FROM site_badges WHERE user_id IN (SELECT id FROM users)
), sizes(table_name, n_rows, min_id, max_id) AS (
    SELECT 'Posts', count(DISTINCT id), min(id), max(id) FROM posts
    UNION ALL SELECT 'Comments', count(DISTINCT id), min(id), max(id) FROM comments
    UNION ALL SELECT 'PostHistory', count(DISTINCT id), min(id), max(id) FROM history
    UNION ALL SELECT 'Votes', count(DISTINCT id), min(id), max(id) FROM votes
    UNION ALL SELECT 'PostLinks', count(DISTINCT id), min(id), max(id) FROM links
    UNION ALL SELECT 'Users', count(DISTINCT id), min(id), max(id) FROM users
    UNION ALL SELECT 'Badges', count(DISTINCT id), min(id), max(id) FROM badges
)
SELECT table_name, (FROM chosen) AS tag, n_rows, min_id, max_id FROM sizes
