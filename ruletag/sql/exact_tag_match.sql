-- Distinct (user, gender tag) pairs; a user with no matching document gets one null row.
WITH m AS (
  SELECT d.id AS userId, CAST(r.id AS VARCHAR) AS tag
  FROM user_docs d LEFT JOIN tag_catalog r ON r.pid = 4 AND r.rule = CAST(d.gender AS VARCHAR)
  WHERE d.id IS NOT NULL
)
SELECT DISTINCT userId, tag AS tagsId FROM m WHERE tag IS NOT NULL
UNION ALL
SELECT userId, CAST(NULL AS VARCHAR) FROM m GROUP BY userId HAVING count(tag) = 0
