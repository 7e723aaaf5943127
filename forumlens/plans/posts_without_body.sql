-- Posts without the Body column.
SELECT Id, PostTypeId, AcceptedAnswerId, CreationDate, Score, ViewCount, OwnerUserId,
       LastEditorUserId, LastEditDate, LastActivityDate, Title, Tags, AnswerCount,
       CommentCount, FavoriteCount, ContentLicense, ParentId, OwnerDisplayName,
       ClosedDate, CommunityOwnedDate, LastEditorDisplayName
FROM posts
