WITH totals AS (
  SELECT PostId, CAST(sum(Score) AS BIGINT) AS CommentsTotalScore FROM comments GROUP BY PostId
)
-- Comment totals with question and author details for every qualifying question.
SELECT p.Id AS PostId, p.Title, p.CommentCount, p.ViewCount, t.CommentsTotalScore,
       u.DisplayName, u.Reputation, u.Location
FROM totals t
JOIN posts p ON p.Id = t.PostId AND p.PostTypeId = 1
JOIN users u ON u.Id = p.OwnerUserId
