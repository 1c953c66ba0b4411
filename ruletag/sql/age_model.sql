-- Age-band tags replacing each matched user's stored tags.
WITH new AS (
  SELECT d.id AS userId, list_distinct(list(CAST(r.id AS VARCHAR))) AS new
  FROM user_docs d JOIN tag_catalog r
    ON r.pid = 14
   AND replace(substr(d.birthday, 1, 10), '-', '') >= string_split(r.rule, '-')[1]
   AND replace(substr(d.birthday, 1, 10), '-', '') <= string_split(r.rule, '-')[2]
  WHERE d.id IS NOT NULL GROUP BY d.id
)
SELECT coalesce(p.userId, n.userId) AS userId,
       CASE WHEN n.new IS NOT NULL THEN array_to_string(list_sort(n.new), ',') ELSE p.tagsId END AS tagsId
FROM user_profile p FULL OUTER JOIN new n ON p.userId = n.userId
