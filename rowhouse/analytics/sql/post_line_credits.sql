-- Each filled line of a post's latest version, with the earliest version that has a matching line.
WITH versions AS (
    SELECT
        *,
        regexp_split_to_array(text, '\r?\n') AS lines,
        row_number() OVER (PARTITION BY post_id ORDER BY creation_date DESC, id DESC) AS age
    FROM (SELECT DISTINCT * FROM site_post_history)
    WHERE post_history_type_id IN (2, 5, 8) AND creation_date IS NOT NULL
), lines AS (
    SELECT *, trim(line, ' ' || chr(9)) AS bare
    FROM (
        SELECT
            * EXCLUDE (text, lines),
            unnest(lines) AS line,
            generate_subscripts(lines, 1) AS line_no
        FROM versions
    )
), firsts AS (
    SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY post_id, bare ORDER BY age DESC) = 1
)
SELECT
    post_id,
    lines.line_no,
    lines.line,
    firsts.id AS history_id,
    firsts.user_id,
    firsts.user_display_name,
    firsts.content_license
FROM lines JOIN firsts USING (post_id, bare)
WHERE lines.age = 1 AND bare != ''
