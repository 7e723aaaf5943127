-- Per question year: questions, those whose accepted answer exists, and the share.
SELECT Year, CAST(count(*) AS BIGINT) AS Questions,
       CAST(count(*) FILTER (WHERE AcceptedAnswerId IN (SELECT Id FROM posts)) AS BIGINT) AS Accepted,
       CAST(count(*) FILTER (WHERE AcceptedAnswerId IN (SELECT Id FROM posts)) AS DOUBLE) / count(*) AS Share
FROM (SELECT CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END AS Year, AcceptedAnswerId FROM posts WHERE PostTypeId = 1)
WHERE Year IS NOT NULL
GROUP BY Year
