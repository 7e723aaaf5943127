-- Every owned question beside its owner's total question views.
SELECT Id, OwnerUserId, ViewCount,
       CAST(sum(ViewCount) OVER (PARTITION BY OwnerUserId) AS BIGINT) AS TotalViews
FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL
