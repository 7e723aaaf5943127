-- Questions whose stored AnswerCount differs from the answer rows present.
SELECT q.Id AS PostId, q.AnswerCount, CAST(coalesce(a.n, 0) AS BIGINT) AS Actual
FROM posts q
LEFT JOIN (SELECT ParentId, count(*) AS n FROM posts
           WHERE PostTypeId = 2 AND ParentId IS NOT NULL GROUP BY ParentId) a
  ON a.ParentId = q.Id
WHERE q.PostTypeId = 1 AND q.AnswerCount IS DISTINCT FROM coalesce(a.n, 0)
