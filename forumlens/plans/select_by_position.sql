-- Posts columns at export positions 8, 12, 15 and 6.
SELECT OwnerUserId, Title, CommentCount, ViewCount FROM posts
