-- Every vote with its period.
SELECT Id, PostId, VoteTypeId, CreationDate, UserId, BountyAmount,
       CASE WHEN (CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END) IN ('2019', '2020', '2021') THEN 'during' WHEN (CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END) IN ('2022') THEN 'after' ELSE 'before' END AS VoteDate
FROM votes
