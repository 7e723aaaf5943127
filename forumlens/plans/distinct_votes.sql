-- Votes with exact repeated rows removed.
SELECT DISTINCT Id, PostId, VoteTypeId, CreationDate, UserId, BountyAmount FROM votes
