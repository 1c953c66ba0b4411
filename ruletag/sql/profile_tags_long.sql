-- One row per user and clean token.
SELECT DISTINCT userId, tag_id
FROM (
  SELECT userId, unnest(list_transform(string_split(tagsId, ','), lambda x: trim(x, ' '))) AS tag_id
  FROM user_profile
) WHERE tag_id <> ''
