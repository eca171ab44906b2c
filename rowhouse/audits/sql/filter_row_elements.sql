-- The lines of a dump that claim to be records.
SELECT line_id, file_name, line
FROM dump_lines
WHERE regexp_matches(line, '^[ \t\v\f]*<row') AND file_name IN (
    'Badges.xml', 'Comments.xml', 'PostHistory.xml', 'PostLinks.xml',
    'Posts.xml', 'Tags.xml', 'Users.xml', 'Votes.xml'
)
