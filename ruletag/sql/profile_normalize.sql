-- Canonical tag text: trimmed, non-empty, distinct tokens sorted and comma-joined.
SELECT userId,
       CASE WHEN len(t) > 0 THEN array_to_string(list_sort(t), ',') END AS tagsId
FROM (
  SELECT userId,
         list_distinct(list_filter(list_transform(string_split(tagsId, ','), lambda x: trim(x, ' ')),
                                   lambda x: x <> '')) AS t
  FROM user_profile
)
