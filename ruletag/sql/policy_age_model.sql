-- Insurance clients' age bands (model 30, key user_id) merged into the stored profile.
WITH new AS (
  SELECT h.user_id AS userId, list_distinct(list(CAST(r.id AS VARCHAR))) AS new
  FROM policy_holders h JOIN tag_catalog r
    ON r.pid = 30
   AND replace(substr(CAST(h.birthday AS VARCHAR), 1, 10), '-', '') >= string_split(r.rule, '-')[1]
   AND replace(substr(CAST(h.birthday AS VARCHAR), 1, 10), '-', '') <= string_split(r.rule, '-')[2]
  WHERE h.user_id IS NOT NULL GROUP BY h.user_id
)
SELECT coalesce(p.userId, n.userId) AS userId,
       CASE WHEN n.new IS NULL THEN p.tagsId
            WHEN p.tagsId IS NULL THEN array_to_string(list_sort(n.new), ',')
            ELSE array_to_string(list_sort(list_distinct(list_concat(string_split(p.tagsId, ','), n.new))), ',')
       END AS tagsId
FROM user_profile p FULL OUTER JOIN new n ON p.userId = n.userId
