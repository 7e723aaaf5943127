-- Per year of bounty start: bounties, bountied posts, total amount, and bounties on answered questions.
WITH b AS (
  SELECT PostId, BountyAmount, CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END AS Year FROM votes WHERE VoteTypeId = 8
), answered AS (
  SELECT Id FROM posts WHERE PostTypeId = 1 AND AcceptedAnswerId IS NOT NULL
)
SELECT Year, CAST(count(*) AS BIGINT) AS Bounties, CAST(count(DISTINCT PostId) AS BIGINT) AS Posts,
       CAST(coalesce(sum(BountyAmount), 0) AS BIGINT) AS TotalAmount,
       CAST(count(*) FILTER (WHERE PostId IN (SELECT Id FROM answered)) AS BIGINT) AS Answered,
       CAST(count(*) FILTER (WHERE PostId IN (SELECT Id FROM answered)) AS DOUBLE) / count(*) AS AnsweredShare
FROM b WHERE Year IS NOT NULL
GROUP BY Year
