-- Posts whose stored comment count differs from the comments present.
SELECT p.Id AS PostId, p.CommentCount, CAST(coalesce(a.Actual, 0) AS BIGINT) AS Actual
FROM posts p
LEFT JOIN (SELECT PostId, count(DISTINCT Id) AS Actual FROM comments GROUP BY PostId) a
  ON a.PostId = p.Id
WHERE p.CommentCount IS DISTINCT FROM coalesce(a.Actual, 0)
