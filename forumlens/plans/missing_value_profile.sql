-- Per table and column: rows, nulls, empty texts and 'NA' texts.
SELECT 'posts' AS "Table", 'Id' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Id IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'PostTypeId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE PostTypeId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'AcceptedAnswerId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE AcceptedAnswerId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'CreationDate' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE CreationDate IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE CreationDate = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE CreationDate = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'Score' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Score IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'ViewCount' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE ViewCount IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'Body' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Body IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE Body = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE Body = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'OwnerUserId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE OwnerUserId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'LastEditorUserId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE LastEditorUserId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'LastEditDate' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE LastEditDate IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE LastEditDate = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE LastEditDate = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'LastActivityDate' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE LastActivityDate IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE LastActivityDate = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE LastActivityDate = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'Title' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Title IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE Title = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE Title = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'Tags' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Tags IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE Tags = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE Tags = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'AnswerCount' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE AnswerCount IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'CommentCount' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE CommentCount IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'FavoriteCount' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE FavoriteCount IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'ContentLicense' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE ContentLicense IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE ContentLicense = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE ContentLicense = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'ParentId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE ParentId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'OwnerDisplayName' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE OwnerDisplayName IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE OwnerDisplayName = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE OwnerDisplayName = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'ClosedDate' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE ClosedDate IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE ClosedDate = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE ClosedDate = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'CommunityOwnedDate' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE CommunityOwnedDate IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE CommunityOwnedDate = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE CommunityOwnedDate = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'posts' AS "Table", 'LastEditorDisplayName' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE LastEditorDisplayName IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE LastEditorDisplayName = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE LastEditorDisplayName = 'NA') AS BIGINT) AS NaTexts FROM posts
UNION ALL
SELECT 'users' AS "Table", 'Id' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Id IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'Reputation' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Reputation IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'CreationDate' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE CreationDate IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE CreationDate = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE CreationDate = 'NA') AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'DisplayName' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE DisplayName IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE DisplayName = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE DisplayName = 'NA') AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'LastAccessDate' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE LastAccessDate IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE LastAccessDate = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE LastAccessDate = 'NA') AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'WebsiteUrl' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE WebsiteUrl IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE WebsiteUrl = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE WebsiteUrl = 'NA') AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'Location' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Location IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE Location = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE Location = 'NA') AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'AboutMe' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE AboutMe IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE AboutMe = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE AboutMe = 'NA') AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'Views' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Views IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'UpVotes' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE UpVotes IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'DownVotes' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE DownVotes IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'ProfileImageUrl' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE ProfileImageUrl IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE ProfileImageUrl = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE ProfileImageUrl = 'NA') AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'users' AS "Table", 'AccountId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE AccountId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM users
UNION ALL
SELECT 'comments' AS "Table", 'Id' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Id IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM comments
UNION ALL
SELECT 'comments' AS "Table", 'PostId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE PostId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM comments
UNION ALL
SELECT 'comments' AS "Table", 'Score' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Score IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM comments
UNION ALL
SELECT 'comments' AS "Table", 'Text' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Text IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE Text = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE Text = 'NA') AS BIGINT) AS NaTexts FROM comments
UNION ALL
SELECT 'comments' AS "Table", 'CreationDate' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE CreationDate IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE CreationDate = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE CreationDate = 'NA') AS BIGINT) AS NaTexts FROM comments
UNION ALL
SELECT 'comments' AS "Table", 'UserId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE UserId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM comments
UNION ALL
SELECT 'comments' AS "Table", 'UserDisplayName' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE UserDisplayName IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE UserDisplayName = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE UserDisplayName = 'NA') AS BIGINT) AS NaTexts FROM comments
UNION ALL
SELECT 'comments' AS "Table", 'ContentLicense' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE ContentLicense IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE ContentLicense = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE ContentLicense = 'NA') AS BIGINT) AS NaTexts FROM comments
UNION ALL
SELECT 'votes' AS "Table", 'Id' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Id IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM votes
UNION ALL
SELECT 'votes' AS "Table", 'PostId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE PostId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM votes
UNION ALL
SELECT 'votes' AS "Table", 'VoteTypeId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE VoteTypeId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM votes
UNION ALL
SELECT 'votes' AS "Table", 'CreationDate' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE CreationDate IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE CreationDate = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE CreationDate = 'NA') AS BIGINT) AS NaTexts FROM votes
UNION ALL
SELECT 'votes' AS "Table", 'UserId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE UserId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM votes
UNION ALL
SELECT 'votes' AS "Table", 'BountyAmount' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE BountyAmount IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM votes
UNION ALL
SELECT 'badges' AS "Table", 'Id' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Id IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM badges
UNION ALL
SELECT 'badges' AS "Table", 'UserId' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE UserId IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM badges
UNION ALL
SELECT 'badges' AS "Table", 'Name' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Name IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE Name = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE Name = 'NA') AS BIGINT) AS NaTexts FROM badges
UNION ALL
SELECT 'badges' AS "Table", 'Date' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Date IS NULL) AS BIGINT) AS Nulls, CAST(count(*) FILTER (WHERE Date = '') AS BIGINT) AS Empties, CAST(count(*) FILTER (WHERE Date = 'NA') AS BIGINT) AS NaTexts FROM badges
UNION ALL
SELECT 'badges' AS "Table", 'Class' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Class IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM badges
UNION ALL
SELECT 'badges' AS "Table", 'TagBased' AS "Column", CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE TagBased IS NULL) AS BIGINT) AS Nulls, CAST(0 AS BIGINT) AS Empties, CAST(0 AS BIGINT) AS NaTexts FROM badges
