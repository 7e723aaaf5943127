-- Per question year, the ten users with the most views on that year's questions.
WITH per AS (
  SELECT Year, OwnerUserId, CAST(sum(ViewCount) AS BIGINT) AS TotalViews
  FROM (SELECT CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END AS Year, OwnerUserId, ViewCount
        FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL)
  WHERE Year IS NOT NULL
  GROUP BY Year, OwnerUserId
), ranked AS (
  SELECT per.Year, u.Id, u.DisplayName, per.TotalViews,
         CAST(row_number() OVER (PARTITION BY per.Year
                                 ORDER BY per.TotalViews DESC NULLS LAST, u.Id ASC) AS INTEGER) AS Rank
  FROM per JOIN users u ON u.Id = per.OwnerUserId
)
SELECT Year, Rank, Id, DisplayName, TotalViews FROM ranked WHERE Rank <= 10
