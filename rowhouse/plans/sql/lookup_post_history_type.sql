-- Each history type label with the number of loaded rows that it labels.
WITH labels("Id", "Type") AS (
    VALUES
        (1, 'Initial Title'), (2, 'Initial Body'), (3, 'Initial Tags'), (4, 'Edit Title'),
        (5, 'Edit Body'), (6, 'Edit Tags'), (7, 'Rollback Title'), (8, 'Rollback Body'),
        (9, 'Rollback Tags'), (10, 'Post Closed'), (11, 'Post Reopened'), (12, 'Post Deleted'),
        (13, 'Post Undeleted'), (14, 'Post Locked'), (15, 'Post Unlocked'),
        (16, 'Community Owned'), (17, 'Post Migrated'), (18, 'Question Merged'),
        (19, 'Question Protected'), (20, 'Question Unprotected'), (22, 'Question Unmerged'),
        (24, 'Suggested Edit Applied'), (25, 'Post Tweeted'), (31, 'Discussion moved to chat'),
        (33, 'Post Notice Added'), (34, 'Post Notice Removed'), (35, 'Post Migrated Away'),
        (36, 'Post Migrated Here'), (37, 'Post Merge Source'), (38, 'Post Merge Destination'),
        (50, 'CommunityBump')
)
SELECT l."Id"::BIGINT AS "Id", l."Type", count(t.id) AS n_uses
FROM labels l LEFT JOIN site_post_history t ON t.post_history_type_id = l."Id"
GROUP BY ALL
