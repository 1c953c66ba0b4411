-- Registration-year tags (model 35) merged into the stored profile.
WITH new AS (
  SELECT d.id AS userId, list_distinct(list(CAST(r.id AS VARCHAR))) AS new
  FROM user_docs d JOIN tag_catalog r
    ON r.pid = 35
   AND replace(substr(strftime(d.registerTime, '%Y-%m-%d %H:%M:%S'), 1, 10), '-', '') >= string_split(r.rule, '-')[1]
   AND replace(substr(strftime(d.registerTime, '%Y-%m-%d %H:%M:%S'), 1, 10), '-', '') <= string_split(r.rule, '-')[2]
  WHERE d.id IS NOT NULL GROUP BY d.id
)
SELECT coalesce(p.userId, n.userId) AS userId,
       CASE WHEN n.new IS NULL THEN p.tagsId
            WHEN p.tagsId IS NULL THEN array_to_string(list_sort(n.new), ',')
            ELSE array_to_string(list_sort(list_distinct(list_concat(string_split(p.tagsId, ','), n.new))), ',')
       END AS tagsId
FROM user_profile p FULL OUTER JOIN new n ON p.userId = n.userId
