-- The comments made within 24 hours of their post.
SELECT DISTINCT
    c.id AS comment_id,
    c.post_id,
    p.owner_user_id,
    (epoch_us(c.creation_date) - epoch_us(p.creation_date)) // 1000 AS delay_ms
FROM site_comments c JOIN site_posts p ON p.id = c.post_id
WHERE c.creation_date BETWEEN p.creation_date AND p.creation_date + INTERVAL 24 HOUR
