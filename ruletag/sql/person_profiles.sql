-- Accounts linked by private devices, directly or through others, as persons with the tags of all their accounts.
WITH RECURSIVE uses AS (SELECT DISTINCT device_id, userId FROM visits WHERE device_id IS NOT NULL AND userId <> 1),
private AS (SELECT device_id FROM uses GROUP BY device_id HAVING count(*) <= 20),
links AS (SELECT DISTINCT a.userId AS a, b.userId AS b FROM uses a JOIN uses b ON a.device_id = b.device_id JOIN private p ON a.device_id = p.device_id),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
accounts AS (SELECT userId FROM visits WHERE userId <> 1 UNION SELECT userId FROM user_profile WHERE userId <> 1),
persons AS (SELECT userId, coalesce(min(b), userId) AS personId FROM accounts LEFT JOIN reached ON userId = a GROUP BY userId),
tokens AS (SELECT userId, trim(unnest(string_split(tagsId, ',')), ' ') AS tag FROM user_profile),
tags AS (
  SELECT personId, array_to_string(list_sort(list(DISTINCT tag)), ',') AS tagsId FROM persons JOIN tokens USING (userId) WHERE tag <> '' GROUP BY personId
)
SELECT userId, personId, tagsId FROM persons LEFT JOIN tags USING (personId)
