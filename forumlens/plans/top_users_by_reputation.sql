-- The fifty users with the highest reputation.
SELECT Id, DisplayName, Reputation, Location FROM users
ORDER BY Reputation DESC NULLS LAST, Id ASC LIMIT 50
