-- Rows per reference whose value names no existing post or user.
SELECT 'comments.PostId' AS Source, 'posts.Id' AS Target,
       CAST(count(PostId) AS BIGINT) AS Checked,
       CAST(count(PostId) FILTER (WHERE PostId NOT IN (SELECT Id FROM posts)) AS BIGINT) AS Orphans
FROM comments
UNION ALL
SELECT 'votes.PostId' AS Source, 'posts.Id' AS Target,
       CAST(count(PostId) AS BIGINT) AS Checked,
       CAST(count(PostId) FILTER (WHERE PostId NOT IN (SELECT Id FROM posts)) AS BIGINT) AS Orphans
FROM votes
UNION ALL
SELECT 'posts.ParentId' AS Source, 'posts.Id' AS Target,
       CAST(count(ParentId) AS BIGINT) AS Checked,
       CAST(count(ParentId) FILTER (WHERE ParentId NOT IN (SELECT Id FROM posts)) AS BIGINT) AS Orphans
FROM posts
UNION ALL
SELECT 'posts.AcceptedAnswerId' AS Source, 'posts.Id' AS Target,
       CAST(count(AcceptedAnswerId) AS BIGINT) AS Checked,
       CAST(count(AcceptedAnswerId) FILTER (WHERE AcceptedAnswerId NOT IN (SELECT Id FROM posts)) AS BIGINT) AS Orphans
FROM posts
UNION ALL
SELECT 'posts.OwnerUserId' AS Source, 'users.Id' AS Target,
       CAST(count(OwnerUserId) AS BIGINT) AS Checked,
       CAST(count(OwnerUserId) FILTER (WHERE OwnerUserId NOT IN (SELECT Id FROM users)) AS BIGINT) AS Orphans
FROM posts
UNION ALL
SELECT 'posts.LastEditorUserId' AS Source, 'users.Id' AS Target,
       CAST(count(LastEditorUserId) AS BIGINT) AS Checked,
       CAST(count(LastEditorUserId) FILTER (WHERE LastEditorUserId NOT IN (SELECT Id FROM users)) AS BIGINT) AS Orphans
FROM posts
UNION ALL
SELECT 'comments.UserId' AS Source, 'users.Id' AS Target,
       CAST(count(UserId) AS BIGINT) AS Checked,
       CAST(count(UserId) FILTER (WHERE UserId NOT IN (SELECT Id FROM users)) AS BIGINT) AS Orphans
FROM comments
UNION ALL
SELECT 'votes.UserId' AS Source, 'users.Id' AS Target,
       CAST(count(UserId) AS BIGINT) AS Checked,
       CAST(count(UserId) FILTER (WHERE UserId NOT IN (SELECT Id FROM users)) AS BIGINT) AS Orphans
FROM votes
UNION ALL
SELECT 'badges.UserId' AS Source, 'users.Id' AS Target,
       CAST(count(UserId) AS BIGINT) AS Checked,
       CAST(count(UserId) FILTER (WHERE UserId NOT IN (SELECT Id FROM users)) AS BIGINT) AS Orphans
FROM badges
