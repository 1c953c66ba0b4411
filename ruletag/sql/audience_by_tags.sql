-- Users holding both tag 5 and tag 18.
SELECT userId FROM user_profile
WHERE tagsId IS NOT NULL
  AND list_has_all(list_transform(string_split(tagsId, ','), lambda x: trim(x, ' ')), ['5', '18'])
