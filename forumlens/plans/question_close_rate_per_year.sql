-- Per question year: questions, those with a valid ClosedDate, and that share.
SELECT Year, CAST(count(*) AS BIGINT) AS Questions,
       CAST(count(*) FILTER (WHERE closed) AS BIGINT) AS Closed,
       CAST(count(*) FILTER (WHERE closed) AS DOUBLE) / count(*) AS Share
FROM (SELECT CASE WHEN (regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL) THEN substr(CreationDate, 1, 4) END AS Year, coalesce((regexp_full_match(ClosedDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(ClosedDate, 1, 10), '%Y-%m-%d') IS NOT NULL), false) AS closed
      FROM posts WHERE PostTypeId = 1)
WHERE Year IS NOT NULL
GROUP BY Year
