-- Each gender or age tag's users as a contact list: usable current numbers, each once, with the smallest user id.
WITH latest AS (
  SELECT id, arg_max(struct_pack(mobile := mobile), struct_pack(m := modified, d := doc_id)).mobile AS mobile
  FROM user_docs WHERE id IS NOT NULL AND id <> 1 GROUP BY id
), tokens AS (
  SELECT userId, trim(unnest(string_split(tagsId, ',')), ' ') AS tag FROM user_profile
)
SELECT c.id AS tag_id, l.mobile, min(l.id) AS userId
FROM tokens t JOIN tag_catalog c ON t.tag = CAST(c.id AS VARCHAR) AND c.pid IN (4, 14) JOIN latest l ON l.id = t.userId
WHERE regexp_full_match(l.mobile, '[0-9]{11}') AND l.mobile <> '00000000000'
GROUP BY ALL
