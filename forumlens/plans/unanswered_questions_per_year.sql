-- Per question year: questions, those with no answer row, those with stored AnswerCount 0.
SELECT Year, CAST(count(*) AS BIGINT) AS Questions,
       CAST(count(*) FILTER (WHERE Id NOT IN (SELECT ParentId FROM posts
                                              WHERE PostTypeId = 2 AND ParentId IS NOT NULL)) AS BIGINT) AS Unanswered,
       CAST(count(*) FILTER (WHERE AnswerCount = 0) AS BIGINT) AS StoredUnanswered
FROM (SELECT Id, AnswerCount,
             CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?')
                   AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL
                  THEN substr(CreationDate, 1, 4) END AS Year
      FROM posts WHERE PostTypeId = 1)
WHERE Year IS NOT NULL
GROUP BY Year
