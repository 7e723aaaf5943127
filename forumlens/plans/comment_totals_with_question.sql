WITH totals AS (
  SELECT PostId, CAST(sum(Score) AS BIGINT) AS CommentsTotalScore FROM comments GROUP BY PostId
)
-- Every commented post id with its total, question fields where it is a question.
SELECT t.PostId, t.CommentsTotalScore, q.OwnerUserId, q.Title, q.CommentCount, q.ViewCount
FROM totals t
LEFT JOIN (SELECT Id, OwnerUserId, Title, CommentCount, ViewCount
           FROM posts WHERE PostTypeId = 1) q ON q.Id = t.PostId
