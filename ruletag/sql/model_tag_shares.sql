-- Holders of each value-rule tag per model, and their share of all profile rows.
WITH long AS (
  SELECT DISTINCT userId, tag_id FROM (
    SELECT userId, unnest(list_transform(string_split(tagsId, ','), lambda x: trim(x, ' '))) AS tag_id
    FROM user_profile
  ) WHERE tag_id <> ''
)
SELECT c.pid AS model_id, l.tag_id, c.name, count(*) AS users,
       count(*) / (SELECT count(*) FROM user_profile) AS share
FROM long l JOIN tag_catalog c ON CAST(c.id AS VARCHAR) = l.tag_id AND c.level = 5
GROUP BY c.pid, l.tag_id, c.name
