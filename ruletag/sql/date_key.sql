-- Birthday as a yyyyMMdd comparison key.
SELECT doc_id, id, replace(substr(birthday, 1, 10), '-', '') AS birth_key FROM user_docs
