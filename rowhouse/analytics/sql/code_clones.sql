-- The code blocks, white space aside, that several posts have held.
WITH bodies AS (
    SELECT DISTINCT id, post_id, creation_date, regexp_split_to_array(text, '\r?\n') AS lines
    FROM site_post_history
    WHERE post_history_type_id IN (2, 5, 8) AND creation_date IS NOT NULL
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
), blocks AS (
    SELECT
        *,
        regexp_replace(array_to_string(lines[first_line:last_line], ''), '[ \t\r]', '', 'g') AS code
    FROM spans JOIN bodies USING (id)
    WHERE kind = 'code'
)
SELECT
    sha256(code) AS fingerprint,
    length(code) AS n_chars,
    count(DISTINCT post_id) AS n_posts,
    first(post_id ORDER BY creation_date, id) AS first_post_id,
    first(id ORDER BY creation_date, id) AS first_history_id,
    first(block_no ORDER BY creation_date, id, block_no) AS first_block_no,
    min(creation_date) AS first_used_at
FROM blocks
GROUP BY code
HAVING n_posts > 1
