-- Owner and views of questions where both are known.
SELECT OwnerUserId, ViewCount FROM posts
WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL AND ViewCount IS NOT NULL
