-- Stored profiles unchanged.
SELECT userId, tagsId FROM user_profile
