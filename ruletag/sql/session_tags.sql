-- The profile with tags for the number of each user's sessions and their mean length in minutes.
WITH rows AS (SELECT DISTINCT visit_id, ts, userId, device_id FROM visits),
logins AS (SELECT device_id, ts AS at, min(userId) AS login FROM rows WHERE userId IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL),
owned AS (
  SELECT userId, ts FROM rows WHERE userId IS NOT NULL
  UNION ALL SELECT l.login, r.ts FROM (SELECT * FROM rows WHERE userId IS NULL AND device_id IS NOT NULL) r
  ASOF JOIN logins l ON r.device_id = l.device_id AND r.ts <= l.at WHERE l.at <= r.ts + INTERVAL 30 MINUTE
), marked AS (
  SELECT userId, ts, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM owned WINDOW w AS (PARTITION BY userId ORDER BY ts)
), numbered AS (SELECT userId, ts, sum(begins) OVER (PARTITION BY userId ORDER BY ts) AS session FROM marked),
sessions AS (SELECT userId, epoch_us(max(ts)) - epoch_us(min(ts)) AS length FROM numbered GROUP BY userId, session),
figures AS (SELECT userId, count(*) AS n, sum(length) // (count(*) * 60000000) AS minutes FROM sessions GROUP BY userId),
new AS (
  SELECT userId, list_sort(list(CAST(id AS VARCHAR))) AS new FROM figures JOIN activity_catalog ON pid IN (210, 220)
    AND CASE pid WHEN 210 THEN n ELSE minutes END BETWEEN CAST(string_split(rule, '-')[1] AS BIGINT) AND CAST(string_split(rule, '-')[2] AS BIGINT)
  GROUP BY userId
)
SELECT coalesce(p.userId, n.userId) AS userId,
       CASE WHEN n.new IS NULL THEN p.tagsId
            WHEN p.tagsId IS NULL THEN array_to_string(n.new, ',')
            ELSE array_to_string(list_sort(list_distinct(list_concat(string_split(p.tagsId, ','), n.new))), ',')
       END AS tagsId
FROM user_profile p FULL OUTER JOIN new n ON p.userId = n.userId
