-- The age model's own rule.
SELECT id, rule FROM tag_catalog WHERE id = 14
