-- Visits of known users with the document in force at that moment and the gender and age tags it alone gives.
WITH seen AS (SELECT DISTINCT visit_id, userId, ts FROM visits WHERE userId IS NOT NULL),
versions AS (
  SELECT id, modified, max(doc_id) AS doc_id FROM user_docs WHERE id IS NOT NULL GROUP BY id, modified
), found AS (
  SELECT s.visit_id, s.userId, v.doc_id FROM seen s ASOF LEFT JOIN versions v ON s.userId = v.id AND s.ts >= v.modified
), tags AS (
  SELECT d.doc_id, array_to_string(list_sort(list(DISTINCT CAST(t.id AS VARCHAR))), ',') AS tagsId
  FROM user_docs d JOIN tag_catalog t
    ON (t.pid = 4 AND t.rule = CAST(d.gender AS VARCHAR))
    OR (t.pid = 14 AND replace(substr(d.birthday, 1, 10), '-', '') BETWEEN string_split(t.rule, '-')[1] AND string_split(t.rule, '-')[2])
  GROUP BY d.doc_id
)
SELECT f.visit_id, f.userId, f.doc_id, t.tagsId FROM found f LEFT JOIN tags t ON f.doc_id = t.doc_id
