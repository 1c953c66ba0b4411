-- The profile with the tags of actions that users did less than 14 days before the last visit of all.
WITH new AS (
  SELECT userId, list_sort(list(DISTINCT CAST(c.id AS VARCHAR))) AS new
  FROM visits v JOIN activity_catalog c ON c.pid = 201 AND c.rule = v.action
  WHERE userId IS NOT NULL AND ts > (SELECT max(ts) FROM visits) - INTERVAL 14 DAY
  GROUP BY userId
)
SELECT coalesce(p.userId, n.userId) AS userId,
       CASE WHEN n.new IS NULL THEN p.tagsId
            WHEN p.tagsId IS NULL THEN array_to_string(n.new, ',')
            ELSE array_to_string(list_sort(list_distinct(list_concat(string_split(p.tagsId, ','), n.new))), ',')
       END AS tagsId
FROM user_profile p FULL OUTER JOIN new n ON p.userId = n.userId
