-- One row per comment Id.
SELECT DISTINCT Id, PostId, Score, Text, CreationDate, UserId, UserDisplayName, ContentLicense
FROM comments
