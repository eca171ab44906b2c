-- Each vote type label with the number of loaded rows that it labels.
WITH labels("Id", "Type") AS (
    VALUES
        (1, 'AcceptedByOriginator'), (2, 'UpMod'), (3, 'DownMod'), (4, 'Offensive'),
        (5, 'Favorite'), (6, 'Close'), (7, 'Reopen'), (8, 'BountyStart'), (9, 'BountyClose'),
        (10, 'Deletion'), (11, 'Undeletion'), (12, 'Spam'), (15, 'ModeratorReview'),
        (16, 'ApproveEditSuggestion')
)
SELECT l."Id"::BIGINT AS "Id", l."Type", count(t.id) AS n_uses
FROM labels l LEFT JOIN site_votes t ON t.vote_type_id = l."Id"
GROUP BY ALL
