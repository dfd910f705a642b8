-- The history type codes and, in the same order, their labels.
WITH labels AS (
    SELECT unnest(range(1, 32) || range(33, 39) || [50, 52, 53, 66]) AS id,
        unnest([
            'Initial Title', 'Initial Body', 'Initial Tags', 'Edit Title', 'Edit Body', 'Edit Tags', 'Rollback Title',
            'Rollback Body', 'Rollback Tags', 'Post Closed', 'Post Reopened', 'Post Deleted', 'Post Undeleted',
            'Post Locked', 'Post Unlocked', 'Community Owned', 'Post Migrated', 'Question Merged',
            'Question Protected', 'Question Unprotected', 'Post Disassociated', 'Question Unmerged',
            'Unknown dev related event', 'Suggested Edit Applied', 'Post Tweeted', 'Vote nullification by dev',
            'Post unmigrated/hidden moderator migration', 'Unknown suggestion event', 'Unknown moderator event',
            'Unknown event', 'Comment discussion moved to chat', 'Post notice added', 'Post notice removed',
            'Post migrated away', 'Post migrated here', 'Post merge source', 'Post merge destination',
            'Bumped by Community User', 'Question became hot network question',
            'Question removed from hot network questions by moderator', 'Created from Ask Wizard'
        ]) AS history_type
)
SELECT l.id, history_type, count(h.id) AS events
FROM labels l LEFT JOIN raw_posthistory h ON h.post_history_type_id = l.id
GROUP BY ALL
