-- Posts per creation year; null and invalid dates form the null group.
SELECT Year, CAST(count(*) AS BIGINT) AS TotalNumber
FROM (SELECT CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END AS Year FROM posts)
GROUP BY Year
