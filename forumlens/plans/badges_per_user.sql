-- Gold, silver and bronze badges per awarded user id.
SELECT UserId,
       CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS Gold,
       CAST(count(*) FILTER (WHERE Class = 2) AS BIGINT) AS Silver,
       CAST(count(*) FILTER (WHERE Class = 3) AS BIGINT) AS Bronze,
       CAST(count(*) AS BIGINT) AS Total
FROM badges GROUP BY UserId
