-- Posts per first four characters of the creation date text.
SELECT substr(CreationDate, 1, 4) AS Year, CAST(count(*) AS BIGINT) AS TotalNumber
FROM posts GROUP BY substr(CreationDate, 1, 4)
