-- Pairs of tags that share questions, with their lift over chance.
WITH uses AS (
    SELECT DISTINCT
        id,
        unnest(list_distinct(regexp_extract_all(
            translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '<([^<>]+)>', 1
        ))) AS tag
    FROM site_posts
    WHERE post_type_id = 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM uses
)
SELECT
    a.tag AS tag_a,
    b.tag AS tag_b,
    count(*) AS n_questions,
    count(*) * (SELECT count(DISTINCT id) FROM uses) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
