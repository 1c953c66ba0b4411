-- Latest birthday per user copied into the mirror, upserting on id.
WITH latest AS (
  SELECT id, birthday FROM (
    SELECT id, birthday, row_number() OVER (PARTITION BY id ORDER BY modified DESC, doc_id DESC) AS rn
    FROM user_docs WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT coalesce(m.id, l.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN l.birthday ELSE m.birthday END AS birthday,
       m.tagsId, m.syncedAt
FROM user_mirror m FULL OUTER JOIN latest l ON m.id = l.id
