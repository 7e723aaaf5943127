-- Per question year and tag, the questions carrying the tag.
SELECT Year, Tag, CAST(count(*) AS BIGINT) AS Questions
FROM (SELECT CASE WHEN regexp_full_match(CreationDate, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND try_strptime(substr(CreationDate, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(CreationDate, 1, 4) END AS Year,
             unnest(list_distinct(regexp_extract_all(Tags, '<([^<>]+)>', 1))) AS Tag
      FROM posts WHERE PostTypeId = 1)
WHERE Year IS NOT NULL
GROUP BY Year, Tag
