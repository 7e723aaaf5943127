-- Every non-null date text that is not a valid date.
SELECT 'posts' AS "Table", 'CreationDate' AS "Column", Id, CreationDate AS Value FROM posts
WHERE CreationDate IS NOT NULL AND NOT (regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL)
UNION
SELECT 'posts' AS "Table", 'LastEditDate' AS "Column", Id, LastEditDate AS Value FROM posts
WHERE LastEditDate IS NOT NULL AND NOT (regexp_full_match(LastEditDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(LastEditDate, 1, 10), '%Y-%m-%d') IS NOT NULL)
UNION
SELECT 'posts' AS "Table", 'LastActivityDate' AS "Column", Id, LastActivityDate AS Value FROM posts
WHERE LastActivityDate IS NOT NULL AND NOT (regexp_full_match(LastActivityDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(LastActivityDate, 1, 10), '%Y-%m-%d') IS NOT NULL)
UNION
SELECT 'posts' AS "Table", 'ClosedDate' AS "Column", Id, ClosedDate AS Value FROM posts
WHERE ClosedDate IS NOT NULL AND NOT (regexp_full_match(ClosedDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(ClosedDate, 1, 10), '%Y-%m-%d') IS NOT NULL)
UNION
SELECT 'posts' AS "Table", 'CommunityOwnedDate' AS "Column", Id, CommunityOwnedDate AS Value FROM posts
WHERE CommunityOwnedDate IS NOT NULL AND NOT (regexp_full_match(CommunityOwnedDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CommunityOwnedDate, 1, 10), '%Y-%m-%d') IS NOT NULL)
UNION
SELECT 'users' AS "Table", 'CreationDate' AS "Column", Id, CreationDate AS Value FROM users
WHERE CreationDate IS NOT NULL AND NOT (regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL)
UNION
SELECT 'users' AS "Table", 'LastAccessDate' AS "Column", Id, LastAccessDate AS Value FROM users
WHERE LastAccessDate IS NOT NULL AND NOT (regexp_full_match(LastAccessDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(LastAccessDate, 1, 10), '%Y-%m-%d') IS NOT NULL)
UNION
SELECT 'comments' AS "Table", 'CreationDate' AS "Column", Id, CreationDate AS Value FROM comments
WHERE CreationDate IS NOT NULL AND NOT (regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL)
UNION
SELECT 'votes' AS "Table", 'CreationDate' AS "Column", Id, CreationDate AS Value FROM votes
WHERE CreationDate IS NOT NULL AND NOT (regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL)
UNION
SELECT 'badges' AS "Table", 'Date' AS "Column", Id, Date AS Value FROM badges
WHERE Date IS NOT NULL AND NOT (regexp_full_match(Date, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(Date, 1, 10), '%Y-%m-%d') IS NOT NULL)
