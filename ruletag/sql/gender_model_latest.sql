-- Gender run on each user's latest document only, merged into the stored profile.
WITH latest AS (
  SELECT id, gender FROM (
    SELECT id, gender, row_number() OVER (PARTITION BY id ORDER BY modified DESC, doc_id DESC) AS rn
    FROM user_docs WHERE id IS NOT NULL) WHERE rn = 1
),
new AS (
  SELECT l.id AS userId, CASE WHEN r.id IS NOT NULL THEN [CAST(r.id AS VARCHAR)] END AS new
  FROM latest l LEFT JOIN tag_catalog r ON r.pid = 4 AND r.rule = CAST(l.gender AS VARCHAR)
)
SELECT coalesce(p.userId, n.userId) AS userId,
       CASE WHEN n.new IS NULL THEN p.tagsId
            WHEN p.tagsId IS NULL THEN array_to_string(list_sort(n.new), ',')
            ELSE array_to_string(list_sort(list_distinct(list_concat(string_split(p.tagsId, ','), n.new))), ',')
       END AS tagsId
FROM user_profile p FULL OUTER JOIN new n ON p.userId = n.userId
