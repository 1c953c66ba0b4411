-- Distinct users per clean token, with the catalog name of the tag.
WITH long AS (
  SELECT DISTINCT userId, tag_id FROM (
    SELECT userId, unnest(list_transform(string_split(tagsId, ','), lambda x: trim(x, ' '))) AS tag_id
    FROM user_profile
  ) WHERE tag_id <> ''
)
SELECT l.tag_id, c.name, count(DISTINCT l.userId) AS users
FROM long l LEFT JOIN tag_catalog c ON CAST(c.id AS VARCHAR) = l.tag_id
GROUP BY l.tag_id, c.name
