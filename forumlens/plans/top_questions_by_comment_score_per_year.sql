WITH totals AS (
  SELECT PostId, CAST(sum(Score) AS BIGINT) AS CommentsTotalScore FROM comments GROUP BY PostId
)
, rows AS (
  SELECT CASE WHEN regexp_full_match(p.CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(p.CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(p.CreationDate, 1, 4) END AS Year, p.Id AS PostId, p.Title, t.CommentsTotalScore, u.DisplayName
  FROM totals t
  JOIN posts p ON p.Id = t.PostId AND p.PostTypeId = 1
  JOIN users u ON u.Id = p.OwnerUserId
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Year
                 ORDER BY CommentsTotalScore DESC NULLS LAST, PostId ASC) AS INTEGER) AS Rank
  FROM rows WHERE Year IS NOT NULL
)
-- Per question year, the ten questions with the best comment score totals.
SELECT Year, Rank, PostId, Title, CommentsTotalScore, DisplayName FROM ranked WHERE Rank <= 10
