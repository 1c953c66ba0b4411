-- Mirror tag sets upserted into the profile by user id (a supplied null overwrites).
SELECT coalesce(p.userId, m.id) AS userId,
       CASE WHEN m.id IS NOT NULL THEN m.tagsId ELSE p.tagsId END AS tagsId
FROM user_profile p FULL OUTER JOIN user_mirror m ON p.userId = m.id
