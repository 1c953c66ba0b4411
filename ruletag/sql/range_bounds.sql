-- Start and end of every range value rule.
SELECT id, string_split(rule, '-')[1] AS "start", string_split(rule, '-')[2] AS "end"
FROM tag_catalog WHERE pid IN (14, 30, 35, 51)
