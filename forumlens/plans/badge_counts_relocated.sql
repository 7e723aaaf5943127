-- Badges per name and year (null year included), year after the count.
SELECT Name, CAST(count(*) AS BIGINT) AS Count, Year
FROM (SELECT Name, CASE WHEN regexp_full_match(Date, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(Date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(Date, 1, 4) END AS Year FROM badges)
GROUP BY Name, Year
