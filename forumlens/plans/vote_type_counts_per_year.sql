-- Votes per year and vote type.
SELECT Year, VoteTypeId, CAST(count(*) AS BIGINT) AS Votes
FROM (SELECT CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END AS Year, VoteTypeId FROM votes)
GROUP BY Year, VoteTypeId
