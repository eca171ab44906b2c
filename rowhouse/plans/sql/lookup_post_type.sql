-- Each post type label with the number of loaded rows that it labels.
WITH labels("Id", "Type") AS (
    VALUES
        (1, 'Question'), (2, 'Answer'), (3, 'Wiki'), (4, 'TagWikiExcerpt'), (5, 'TagWiki'),
        (6, 'ModeratorNomination'), (7, 'WikiPlaceholder'), (8, 'PrivilegeWiki')
)
SELECT l."Id"::BIGINT AS "Id", l."Type", count(t.id) AS n_uses
FROM labels l LEFT JOIN site_posts t ON t.post_type_id = l."Id"
GROUP BY ALL
