-- Names of each profile's known tags ordered by tag id.
WITH long AS (
  SELECT DISTINCT userId, tag_id FROM (
    SELECT userId, unnest(list_transform(string_split(tagsId, ','), lambda x: trim(x, ' '))) AS tag_id
    FROM user_profile
  ) WHERE tag_id <> ''
),
named AS (
  SELECT l.userId, list(c.name ORDER BY c.id) AS names
  FROM long l JOIN tag_catalog c ON CAST(c.id AS VARCHAR) = l.tag_id
  GROUP BY l.userId
)
SELECT p.userId, coalesce(n.names, CAST([] AS VARCHAR[])) AS names
FROM user_profile p LEFT JOIN named n ON p.userId = n.userId
