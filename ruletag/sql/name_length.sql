-- Username length in code points.
SELECT doc_id, CAST(length(username) AS INTEGER) AS name_length FROM user_docs
