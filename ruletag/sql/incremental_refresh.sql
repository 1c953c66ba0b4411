-- The profile after a feed of document changes: touched users get the gender and age tags of their documents as they are then.
WITH feed AS (
  SELECT DISTINCT change_id, doc_id, op, id, gender, birthday FROM doc_changes WHERE op IN ('upsert', 'delete')
), final AS (
  SELECT doc_id, max_by(op, change_id) AS op, arg_max_null(id, change_id) AS id, arg_max_null(gender, change_id) AS gender, arg_max_null(birthday, change_id) AS birthday
  FROM feed GROUP BY doc_id
), docs AS (
  SELECT doc_id, id, gender, birthday FROM user_docs WHERE doc_id NOT IN (SELECT doc_id FROM final)
  UNION ALL SELECT doc_id, id, gender, birthday FROM final WHERE op = 'upsert'
), touched AS (
  SELECT id AS userId FROM user_docs WHERE id IS NOT NULL AND doc_id IN (SELECT doc_id FROM final)
  UNION SELECT id FROM feed WHERE op = 'upsert' AND id IS NOT NULL
), tokens AS (
  SELECT userId, trim(t, ' ') AS tag FROM user_profile SEMI JOIN touched USING (userId), unnest(string_split(tagsId, ',')) AS x(t)
  WHERE trim(t, ' ') <> '' AND trim(t, ' ') NOT IN (SELECT CAST(id AS VARCHAR) FROM tag_catalog WHERE pid IN (4, 14))
  UNION SELECT d.id, CAST(r.id AS VARCHAR) FROM docs d JOIN tag_catalog r ON r.pid = 4 AND r.rule = CAST(d.gender AS VARCHAR) WHERE d.id IN (SELECT userId FROM touched)
  UNION SELECT d.id, CAST(r.id AS VARCHAR) FROM docs d JOIN tag_catalog r ON r.pid = 14
    AND replace(substr(d.birthday, 1, 10), '-', '') BETWEEN string_split(r.rule, '-')[1] AND string_split(r.rule, '-')[2]
    WHERE d.id IN (SELECT userId FROM touched)
)
SELECT userId, tagsId FROM user_profile ANTI JOIN touched USING (userId)
UNION ALL
SELECT userId, array_to_string(list_sort(list(tag) FILTER (tag IS NOT NULL)), ',') FROM touched LEFT JOIN tokens USING (userId) GROUP BY userId
