-- The hundred highest-scored posts.
SELECT Id, PostTypeId, Score, Title FROM posts
ORDER BY Score DESC NULLS LAST, Id ASC LIMIT 100
