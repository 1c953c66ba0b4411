-- Latest document per non-null id: greatest modified, then greatest doc_id.
SELECT doc_id, id, username, gender, birthday, job, marriage, politicalFace, nationality,
       vipLevel, mobile, email, registerTime, lastLoginTime, modified
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC, doc_id DESC) AS rn
  FROM user_docs WHERE id IS NOT NULL
) WHERE rn = 1
