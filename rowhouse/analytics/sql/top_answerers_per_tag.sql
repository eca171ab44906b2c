-- The ten users whose answers score highest under each tag.
WITH uses AS (
    SELECT DISTINCT
        id AS parent_id,
        unnest(list_distinct(regexp_extract_all(
            translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '<([^<>]+)>', 1
        ))) AS tag
    FROM site_posts
    WHERE post_type_id = 1
), totals AS (
    SELECT
        tag,
        owner_user_id AS user_id,
        count(*) AS n_answers,
        coalesce(sum(score), 0)::BIGINT AS total_score
    FROM (SELECT DISTINCT * FROM site_posts) JOIN uses USING (parent_id)
    WHERE post_type_id = 2 AND owner_user_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    tag,
    row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, user_id) AS "position",
    user_id,
    display_name,
    n_answers,
    total_score
FROM totals LEFT JOIN (SELECT DISTINCT * FROM site_users) u ON u.id = user_id
QUALIFY "position" <= 10
