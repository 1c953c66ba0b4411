-- Stored gender tags other than the one the user's latest document gives.
WITH latest AS (
  SELECT id, gender FROM (
    SELECT id, gender, row_number() OVER (PARTITION BY id ORDER BY modified DESC, doc_id DESC) AS rn
    FROM user_docs WHERE id IS NOT NULL) WHERE rn = 1
),
now AS (
  SELECT l.id AS userId, CAST(r.id AS VARCHAR) AS tag
  FROM latest l LEFT JOIN tag_catalog r ON r.pid = 4 AND r.rule = CAST(l.gender AS VARCHAR)
),
long AS (
  SELECT DISTINCT userId, tag_id FROM (
    SELECT userId, unnest(list_transform(string_split(tagsId, ','), lambda x: trim(x, ' '))) AS tag_id
    FROM user_profile
  ) WHERE tag_id IN (SELECT CAST(id AS VARCHAR) FROM tag_catalog WHERE pid = 4)
),
held AS (SELECT userId, list(tag_id) AS held FROM long GROUP BY userId)
SELECT h.userId,
       list_sort(list_filter(h.held, lambda t: NOT list_contains(coalesce(n.now, []), t))) AS stale
FROM held h JOIN (SELECT userId, list(tag) FILTER (WHERE tag IS NOT NULL) AS now FROM now GROUP BY userId) n
  ON h.userId = n.userId
WHERE len(list_filter(h.held, lambda t: NOT list_contains(coalesce(n.now, []), t))) > 0
