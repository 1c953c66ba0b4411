-- Users holding two or more distinct tags of one model.
WITH long AS (
  SELECT DISTINCT userId, tag_id FROM (
    SELECT userId, unnest(list_transform(string_split(tagsId, ','), lambda x: trim(x, ' '))) AS tag_id
    FROM user_profile
  ) WHERE tag_id <> ''
)
SELECT l.userId, c.pid AS model_id, array_to_string(list_sort(list(DISTINCT l.tag_id)), ',') AS tags
FROM long l JOIN tag_catalog c ON CAST(c.id AS VARCHAR) = l.tag_id AND c.level = 5 AND c.pid IS NOT NULL
GROUP BY l.userId, c.pid
HAVING count(DISTINCT l.tag_id) >= 2
