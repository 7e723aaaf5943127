-- Ids held by more than one row, per table, and whether the rows are equal.
SELECT 'posts' AS "Table", Id, CAST(count(*) AS BIGINT) AS Copies,
       count(DISTINCT posts) = 1 AS Identical
FROM posts GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'users', Id, CAST(count(*) AS BIGINT), count(DISTINCT users) = 1
FROM users GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'comments', Id, CAST(count(*) AS BIGINT), count(DISTINCT comments) = 1
FROM comments GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'votes', Id, CAST(count(*) AS BIGINT), count(DISTINCT votes) = 1
FROM votes GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'badges', Id, CAST(count(*) AS BIGINT), count(DISTINCT badges) = 1
FROM badges GROUP BY Id HAVING count(*) > 1
