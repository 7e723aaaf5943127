-- Each year's most awarded badge and its share, counted exactly.
WITH counted AS (
  SELECT Year, Name, count(*) AS Count
  FROM (SELECT CASE WHEN regexp_full_match(Date, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(Date, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(Date, 1, 4) END AS Year, Name FROM badges)
  WHERE Year IS NOT NULL
  GROUP BY Year, Name
), ranked AS (
  SELECT Year, Name, CAST(Count AS DOUBLE) / sum(Count) OVER (PARTITION BY Year) AS share,
         row_number() OVER (PARTITION BY Year ORDER BY Count DESC, Name ASC) AS rn
  FROM counted
)
SELECT Year, Name, CAST(share AS DOUBLE) AS MaxPercentage FROM ranked WHERE rn = 1
