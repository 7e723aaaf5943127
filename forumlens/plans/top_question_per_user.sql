-- Each owner's most viewed question (null views last, ties to the smaller Id).
SELECT OwnerUserId, Id AS PostId, Title, ViewCount
FROM (SELECT OwnerUserId, Id, Title, ViewCount,
             row_number() OVER (PARTITION BY OwnerUserId
                                ORDER BY ViewCount DESC NULLS LAST, Id ASC) AS rn
      FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL)
WHERE rn = 1
