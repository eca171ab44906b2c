-- History events per kind of event and kind of post.
WITH event_labels(id, label) AS (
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
), post_labels(id, label) AS (
    VALUES
        (1, 'Question'), (2, 'Answer'), (3, 'Wiki'), (4, 'TagWikiExcerpt'), (5, 'TagWiki'),
        (6, 'ModeratorNomination'), (7, 'WikiPlaceholder'), (8, 'PrivilegeWiki')
)
SELECT
    coalesce(e.label, 'Unknown') AS history_type,
    if(p.id IS NULL, 'Missing', coalesce(k.label, 'Unknown')) AS post_type,
    count(*) AS n_events,
    count(DISTINCT h.post_id) AS n_posts,
    count(DISTINCT h.user_id) AS n_users,
    min(h.creation_date) AS first_at,
    max(h.creation_date) AS last_at
FROM (SELECT DISTINCT * FROM site_post_history) h
LEFT JOIN (SELECT DISTINCT * FROM site_posts) p ON p.id = h.post_id
LEFT JOIN event_labels e ON e.id = h.post_history_type_id
LEFT JOIN post_labels k ON k.id = p.post_type_id
GROUP BY ALL
