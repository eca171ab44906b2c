-- Each tag's questions per month, their share of the month and the change on the month before.
WITH questions AS (
    SELECT
        date_trunc('month', creation_date)::DATE AS month,
        list_distinct(regexp_extract_all(
            translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '<([^<>]+)>', 1
        )) AS tag_set
    FROM (SELECT DISTINCT * FROM site_posts)
    WHERE post_type_id = 1 AND creation_date IS NOT NULL
), counts AS (
    SELECT tag, month, count(*) AS n
    FROM (SELECT month, unnest(tag_set) AS tag FROM questions)
    GROUP BY ALL
)
SELECT
    c.tag,
    c.month,
    c.n AS n_questions,
    c.n / (SELECT count(*) FROM questions q WHERE q.month = c.month) AS share,
    c.n - coalesce(b.n, 0) AS change
FROM counts c LEFT JOIN counts b ON b.tag = c.tag AND b.month = c.month - INTERVAL 1 MONTH
