-- All accepted models (4, 14, 8, 30, 35; 25 has repeated rule values) merged into the profile.
WITH matches AS (
  SELECT d.id AS userId, CAST(r.id AS VARCHAR) AS tag
  FROM user_docs d LEFT JOIN tag_catalog r
    ON (r.pid = 4 AND r.rule = CAST(d.gender AS VARCHAR))
    OR (r.pid = 8 AND r.rule = CAST(d.job AS VARCHAR))
  WHERE d.id IS NOT NULL
  UNION ALL
  SELECT d.id, CAST(r.id AS VARCHAR)
  FROM user_docs d JOIN tag_catalog r
    ON r.pid = 14
   AND replace(substr(d.birthday, 1, 10), '-', '') >= string_split(r.rule, '-')[1]
   AND replace(substr(d.birthday, 1, 10), '-', '') <= string_split(r.rule, '-')[2]
  WHERE d.id IS NOT NULL
  UNION ALL
  SELECT d.id, CAST(r.id AS VARCHAR)
  FROM user_docs d JOIN tag_catalog r
    ON r.pid = 35
   AND replace(substr(strftime(d.registerTime, '%Y-%m-%d %H:%M:%S'), 1, 10), '-', '') >= string_split(r.rule, '-')[1]
   AND replace(substr(strftime(d.registerTime, '%Y-%m-%d %H:%M:%S'), 1, 10), '-', '') <= string_split(r.rule, '-')[2]
  WHERE d.id IS NOT NULL
  UNION ALL
  SELECT h.user_id, CAST(r.id AS VARCHAR)
  FROM policy_holders h JOIN tag_catalog r
    ON r.pid = 30
   AND replace(substr(CAST(h.birthday AS VARCHAR), 1, 10), '-', '') >= string_split(r.rule, '-')[1]
   AND replace(substr(CAST(h.birthday AS VARCHAR), 1, 10), '-', '') <= string_split(r.rule, '-')[2]
  WHERE h.user_id IS NOT NULL
),
new AS (
  SELECT userId, CASE WHEN count(tag) > 0 THEN list_distinct(list(tag)) END AS new
  FROM matches GROUP BY userId
)
SELECT coalesce(p.userId, n.userId) AS userId,
       CASE WHEN n.new IS NULL THEN p.tagsId
            WHEN p.tagsId IS NULL THEN array_to_string(list_sort(n.new), ',')
            ELSE array_to_string(list_sort(list_distinct(list_concat(string_split(p.tagsId, ','), n.new))), ',')
       END AS tagsId
FROM user_profile p FULL OUTER JOIN new n ON p.userId = n.userId
