-- Share of negative votes among all votes, per vote year.
SELECT Year, CAST(count(*) AS BIGINT) AS Votes,
       CAST(count(*) FILTER (WHERE VoteTypeId IN (3, 4, 12)) AS BIGINT) AS NegativeVotes,
       CAST(count(*) FILTER (WHERE VoteTypeId IN (3, 4, 12)) AS DOUBLE) / count(*) AS Share
FROM (SELECT CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END AS Year, VoteTypeId FROM votes)
GROUP BY Year
