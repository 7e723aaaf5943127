-- Question count and total views per asking user.
SELECT u.Id, u.DisplayName, q.Questions, q.TotalViews
FROM users u
JOIN (SELECT OwnerUserId, CAST(count(*) AS BIGINT) AS Questions,
             CAST(sum(ViewCount) AS BIGINT) AS TotalViews
      FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL
      GROUP BY OwnerUserId) q ON u.Id = q.OwnerUserId
