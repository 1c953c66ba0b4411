-- Job codes matched to the job model's rules with surrounding spaces ignored, merged.
WITH new AS (
  SELECT d.id AS userId,
         CASE WHEN count(r.id) > 0 THEN list_distinct(list(CAST(r.id AS VARCHAR))) END AS new
  FROM user_docs d LEFT JOIN tag_catalog r ON r.pid = 8 AND trim(r.rule, ' ') = CAST(d.job AS VARCHAR)
  WHERE d.id IS NOT NULL GROUP BY d.id
)
SELECT coalesce(p.userId, n.userId) AS userId,
       CASE WHEN n.new IS NULL THEN p.tagsId
            WHEN p.tagsId IS NULL THEN array_to_string(list_sort(n.new), ',')
            ELSE array_to_string(list_sort(list_distinct(list_concat(string_split(p.tagsId, ','), n.new))), ',')
       END AS tagsId
FROM user_profile p FULL OUTER JOIN new n ON p.userId = n.userId
