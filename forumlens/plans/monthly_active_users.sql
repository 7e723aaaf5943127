-- Per month: distinct users who posted, commented or voted, and how many did each.
WITH acts AS (
  SELECT CASE WHEN (regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL) THEN substr(CreationDate, 1, 7) END AS Month, OwnerUserId AS UserId, 'post' AS kind FROM posts
  UNION ALL
  SELECT CASE WHEN (regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL) THEN substr(CreationDate, 1, 7) END, UserId, 'comment' FROM comments
  UNION ALL
  SELECT CASE WHEN (regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL) THEN substr(CreationDate, 1, 7) END, UserId, 'vote' FROM votes
), per_user AS (
  SELECT Month, UserId, bool_or(kind = 'post') AS p, bool_or(kind = 'comment') AS c,
         bool_or(kind = 'vote') AS v
  FROM acts WHERE Month IS NOT NULL AND UserId IS NOT NULL
  GROUP BY Month, UserId
)
SELECT Month, CAST(count(*) AS BIGINT) AS ActiveUsers,
       CAST(count(*) FILTER (WHERE p) AS BIGINT) AS Posters,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS Commenters,
       CAST(count(*) FILTER (WHERE v) AS BIGINT) AS Voters
FROM per_user GROUP BY Month
