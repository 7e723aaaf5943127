-- Per post, comments by its own owner; unknown matches unknown.
SELECT p.Id AS PostId, p.OwnerUserId, CAST(count(*) AS BIGINT) AS OwnerComments
FROM posts p
JOIN comments c ON c.PostId = p.Id AND c.UserId IS NOT DISTINCT FROM p.OwnerUserId
GROUP BY p.Id, p.OwnerUserId
