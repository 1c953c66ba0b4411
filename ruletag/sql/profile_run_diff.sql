-- Tags the gender run adds to or removes from each stored profile (raw tokens).
WITH new AS (
  SELECT d.id AS userId,
         CASE WHEN count(r.id) > 0 THEN list_distinct(list(CAST(r.id AS VARCHAR))) END AS new
  FROM user_docs d LEFT JOIN tag_catalog r ON r.pid = 4 AND r.rule = CAST(d.gender AS VARCHAR)
  WHERE d.id IS NOT NULL GROUP BY d.id
),
after AS (
  SELECT coalesce(p.userId, n.userId) AS userId, p.tagsId AS before,
         CASE WHEN n.new IS NULL THEN p.tagsId
              WHEN p.tagsId IS NULL THEN array_to_string(list_sort(n.new), ',')
              ELSE array_to_string(list_sort(list_distinct(list_concat(string_split(p.tagsId, ','), n.new))), ',')
         END AS after
  FROM user_profile p FULL OUTER JOIN new n ON p.userId = n.userId
),
sets AS (
  SELECT userId, coalesce(string_split(before, ','), []) AS b, coalesce(string_split(after, ','), []) AS a FROM after
)
SELECT userId,
       list_sort(list_distinct(list_filter(a, lambda x: NOT list_contains(b, x)))) AS added,
       list_sort(list_distinct(list_filter(b, lambda x: NOT list_contains(a, x)))) AS removed
FROM sets
WHERE len(list_filter(a, lambda x: NOT list_contains(b, x))) > 0
   OR len(list_filter(b, lambda x: NOT list_contains(a, x))) > 0
