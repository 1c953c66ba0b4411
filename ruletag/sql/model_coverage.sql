-- Users, tagged, untagged and distinct matches for the gender and age models.
WITH ids AS (SELECT DISTINCT id FROM user_docs WHERE id IS NOT NULL),
g AS (SELECT DISTINCT d.id, r.id AS tag FROM user_docs d JOIN tag_catalog r
        ON r.pid = 4 AND r.rule = CAST(d.gender AS VARCHAR) WHERE d.id IS NOT NULL),
a AS (SELECT DISTINCT d.id, r.id AS tag FROM user_docs d JOIN tag_catalog r
        ON r.pid = 14
       AND replace(substr(d.birthday, 1, 10), '-', '') >= string_split(r.rule, '-')[1]
       AND replace(substr(d.birthday, 1, 10), '-', '') <= string_split(r.rule, '-')[2]
      WHERE d.id IS NOT NULL)
SELECT CAST(4 AS BIGINT) AS model_id, (SELECT count(*) FROM ids) AS users,
       (SELECT count(DISTINCT id) FROM g) AS tagged,
       (SELECT count(*) FROM ids) - (SELECT count(DISTINCT id) FROM g) AS untagged,
       (SELECT count(*) FROM g) AS matches
UNION ALL
SELECT CAST(14 AS BIGINT), (SELECT count(*) FROM ids), (SELECT count(DISTINCT id) FROM a),
       (SELECT count(*) FROM ids) - (SELECT count(DISTINCT id) FROM a), (SELECT count(*) FROM a)
