-- First gender run without a stored profile: the new tags alone.
SELECT d.id AS userId,
       CASE WHEN count(r.id) > 0 THEN array_to_string(list_sort(list_distinct(list(CAST(r.id AS VARCHAR)))), ',') END AS tagsId
FROM user_docs d LEFT JOIN tag_catalog r ON r.pid = 4 AND r.rule = CAST(d.gender AS VARCHAR)
WHERE d.id IS NOT NULL GROUP BY d.id
