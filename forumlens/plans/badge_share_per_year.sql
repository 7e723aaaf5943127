-- Every badge's count and share of its year's awards.
WITH counted AS (
  SELECT Year, Name, CAST(count(*) AS BIGINT) AS Count
  FROM (SELECT CASE WHEN regexp_full_match(Date, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(Date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(Date, 1, 4) END AS Year, Name FROM badges)
  WHERE Year IS NOT NULL GROUP BY Year, Name
)
SELECT Year, Name, Count, CAST(sum(Count) OVER (PARTITION BY Year) AS BIGINT) AS CountTotal,
       CAST(Count AS DOUBLE) / sum(Count) OVER (PARTITION BY Year) AS Share
FROM counted
