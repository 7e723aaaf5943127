-- Per tag, the ten users whose answers on questions with the tag score highest.
WITH tags AS (
  SELECT DISTINCT Id, unnest(regexp_extract_all(Tags, '<([^<>]+)>', 1)) AS Tag
  FROM posts WHERE PostTypeId = 1
), per_tag AS (
  SELECT t.Tag, a.OwnerUserId AS UserId, CAST(count(*) AS BIGINT) AS Answers,
         CAST(sum(a.Score) AS BIGINT) AS Score
  FROM posts a JOIN tags t ON t.Id = a.ParentId
  WHERE a.PostTypeId = 2 AND a.OwnerUserId IS NOT NULL
  GROUP BY t.Tag, a.OwnerUserId
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Tag
                 ORDER BY Score DESC, Answers DESC, UserId ASC) AS INTEGER) AS Rank
  FROM per_tag
)
SELECT Tag, Rank, UserId, Answers, Score FROM ranked WHERE Rank <= 10
