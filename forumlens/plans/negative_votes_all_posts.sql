-- Every titled post with negative votes in 2019-2021, with its counts.
WITH per_post AS (
  SELECT PostId,
         CAST(count(*) FILTER (WHERE period = 'before') AS BIGINT) AS BeforeCOVIDVotes,
         CAST(count(*) FILTER (WHERE period = 'during') AS BIGINT) AS DuringCOVIDVotes,
         CAST(count(*) FILTER (WHERE period = 'after') AS BIGINT) AS AfterCOVIDVotes,
         CAST(count(*) AS BIGINT) AS Votes
  FROM (SELECT PostId, CASE WHEN (CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END) IN ('2019', '2020', '2021') THEN 'during' WHEN (CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END) IN ('2022') THEN 'after' ELSE 'before' END AS period
        FROM votes WHERE VoteTypeId IN (3, 4, 12))
  GROUP BY PostId
)
SELECT p.Title, CASE WHEN regexp_full_match(p.CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(p.CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(p.CreationDate, 1, 10) END AS Date, w.PostId,
       w.BeforeCOVIDVotes, w.DuringCOVIDVotes, w.AfterCOVIDVotes, w.Votes
FROM per_post w JOIN posts p ON p.Id = w.PostId
WHERE p.Title IS NOT NULL AND p.Title <> '' AND w.DuringCOVIDVotes > 0
