-- The age model's source with its listed fields.
SELECT id, birthday FROM user_docs
