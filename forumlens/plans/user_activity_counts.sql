-- Per user: questions, answers, distinct comments and distinct badges.
SELECT u.Id,
       CAST(coalesce(p.Questions, 0) AS BIGINT) AS Questions,
       CAST(coalesce(p.Answers, 0) AS BIGINT) AS Answers,
       CAST(coalesce(c.Comments, 0) AS BIGINT) AS Comments,
       CAST(coalesce(b.Badges, 0) AS BIGINT) AS Badges
FROM users u
LEFT JOIN (SELECT OwnerUserId, count(*) FILTER (WHERE PostTypeId = 1) AS Questions,
                  count(*) FILTER (WHERE PostTypeId = 2) AS Answers
           FROM posts GROUP BY OwnerUserId) p ON p.OwnerUserId = u.Id
LEFT JOIN (SELECT UserId, count(DISTINCT Id) AS Comments FROM comments GROUP BY UserId) c
  ON c.UserId = u.Id
LEFT JOIN (SELECT UserId, count(DISTINCT Id) AS Badges FROM badges GROUP BY UserId) b
  ON b.UserId = u.Id
