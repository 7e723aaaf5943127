-- The twenty post ids with the most negative votes (counted exactly; ties to the smaller id).
SELECT PostId, CAST(count(*) AS DOUBLE) AS EstimatedVotes
FROM votes WHERE VoteTypeId IN (3, 4, 12)
GROUP BY PostId
ORDER BY count(*) DESC, PostId ASC
LIMIT 20
