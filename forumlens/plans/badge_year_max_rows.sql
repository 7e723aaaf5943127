-- Every badge reaching its year's highest count, with its share.
WITH counted AS (
  SELECT Year, Name, count(*) AS Count
  FROM (SELECT CASE WHEN regexp_full_match(Date, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(Date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(Date, 1, 4) END AS Year, Name FROM badges)
  WHERE Year IS NOT NULL GROUP BY Year, Name
), shares AS (
  SELECT Year, Name, Count, max(Count) OVER (PARTITION BY Year) AS top,
         CAST(Count AS DOUBLE) / sum(Count) OVER (PARTITION BY Year) AS MaxPercentage
  FROM counted
)
SELECT Year, Name, MaxPercentage FROM shares WHERE Count = top
