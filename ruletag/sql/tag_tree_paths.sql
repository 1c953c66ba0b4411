-- Names from the root down to each catalog row; null when the chain breaks.
WITH RECURSIVE walk(id, cur, names, broken) AS (
  SELECT id, pid, [name], false FROM tag_catalog
  UNION ALL
  SELECT w.id, c.pid, list_prepend(c.name, w.names), false
  FROM walk w JOIN tag_catalog c ON c.id = w.cur
),
ends AS (
  SELECT w.id, w.cur, w.names FROM walk w
  WHERE w.cur IS NULL OR NOT EXISTS (SELECT 1 FROM tag_catalog c WHERE c.id = w.cur)
)
SELECT id,
       CASE WHEN cur IS NULL THEN array_to_string(names, ' / ') END AS path,
       CASE WHEN cur IS NULL THEN CAST(len(names) AS INTEGER) END AS depth
FROM ends
