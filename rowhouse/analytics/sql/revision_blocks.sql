-- The text and code blocks of every body revision, worked out line by line.
WITH bodies AS (
    SELECT DISTINCT id, post_id, regexp_split_to_array(text, '\r?\n') AS lines
    FROM site_post_history
    WHERE post_history_type_id IN (2, 5, 8)
), numbered AS (
    SELECT id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM bodies
), fenced AS (
    SELECT *, count(*) FILTER (line LIKE '```%') OVER (PARTITION BY id ORDER BY line_no) AS fences
    FROM numbered
), kinds AS (
    SELECT *, if(fences % 2 = 1 OR regexp_matches(line, '^(    |\t)'), 'code', 'text') AS kind
    FROM fenced
    WHERE line NOT LIKE '```%' AND NOT regexp_full_match(line, '[ \t]*')
), starts AS (
    SELECT
        *,
        (kind, fences) IS DISTINCT FROM lag((kind, fences)) OVER (PARTITION BY id ORDER BY line_no)
            AS is_start
    FROM kinds
), spans AS (
    SELECT id, block_no, kind, min(line_no) AS first_line, max(line_no) AS last_line
    FROM (
        SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY id ORDER BY line_no) AS block_no
        FROM starts
    )
    GROUP BY ALL
)
SELECT
    id AS history_id,
    block_no,
    post_id,
    kind,
    array_to_string(lines[first_line:last_line], chr(10)) AS content
FROM spans JOIN bodies USING (id)
