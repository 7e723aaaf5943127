-- The ten users whose questions drew the most views.
SELECT u.Id, u.DisplayName, q.TotalViews
FROM users u
JOIN (SELECT OwnerUserId, CAST(sum(ViewCount) AS BIGINT) AS TotalViews
      FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL
      GROUP BY OwnerUserId) q ON u.Id = q.OwnerUserId
ORDER BY q.TotalViews DESC NULLS LAST, u.Id ASC
LIMIT 10
