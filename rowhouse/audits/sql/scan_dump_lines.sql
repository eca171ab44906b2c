-- Lines, row lines and bytes of each dump file.
SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (is_row) AS n_row_lines,
    count(*) FILTER (regexp_full_match(line, '[ \t]*')) AS n_blank,
    sum(if(is_row, strlen(line), 0))::BIGINT AS row_bytes,
    max(if(is_row, strlen(line), 0)) AS max_row_bytes
FROM (SELECT *, regexp_matches(line, '^[ \t\v\f]*<row') AS is_row FROM dump_lines)
WHERE file_name IN (
    'Badges.xml', 'Comments.xml', 'PostHistory.xml', 'PostLinks.xml',
    'Posts.xml', 'Tags.xml', 'Users.xml', 'Votes.xml'
)
GROUP BY file_name
