-- Profile rows whose user is no non-null document id.
SELECT p.userId, p.tagsId FROM user_profile p
WHERE NOT EXISTS (SELECT 1 FROM user_docs d WHERE d.id IS NOT NULL AND d.id = p.userId)
