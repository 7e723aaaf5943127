WITH RECURSIVE
lost AS (
    SELECT Id FROM posts
    WHERE ParentId IS NOT NULL AND ParentId NOT IN (SELECT Id FROM posts)
    UNION
    SELECT p.Id FROM posts p JOIN lost ON p.ParentId = lost.Id
),
usable AS (SELECT Id FROM posts WHERE Id NOT IN (SELECT Id FROM lost)),
items AS (
    SELECT 'posts' AS "Table", Id, CreationDate AS Day, Id IN (SELECT Id FROM lost) AS Unusable FROM posts
    UNION ALL
    SELECT 'users', Id, CreationDate, false FROM users
    UNION ALL
    SELECT 'comments', Id, CreationDate, PostId NOT IN (SELECT Id FROM usable) FROM comments
    UNION ALL
    SELECT 'votes', Id, CreationDate, PostId NOT IN (SELECT Id FROM usable) FROM votes
    UNION ALL
    SELECT 'badges', Id, "Date", false FROM badges
)
SELECT "Table", Id, 'copies' AS Problem FROM items GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT DISTINCT "Table", Id, 'post' FROM items WHERE Unusable
UNION ALL
SELECT DISTINCT "Table", Id, 'date' FROM items
WHERE Day IS NOT NULL
  AND NOT (regexp_full_match(Day, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
           AND try_strptime(substr(Day, 1, 10), '%Y-%m-%d') IS NOT NULL)
