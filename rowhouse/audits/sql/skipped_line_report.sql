-- The lines of a dump that a load drops silently.
SELECT
    line_id,
    file_name,
    line,
    regexp_matches(line, '<[rR][oO][wW]|/>[ \t]*$') AS may_hold_row
FROM dump_lines
WHERE NOT regexp_matches(line, '^[ \t\v\f]*<row') AND file_name IN (
    'Badges.xml', 'Comments.xml', 'PostHistory.xml', 'PostLinks.xml',
    'Posts.xml', 'Tags.xml', 'Users.xml', 'Votes.xml'
)
