-- Pairs of well-formed bands under one range model whose intervals intersect.
WITH b AS (
  SELECT id, pid, string_split(rule, '-')[1] AS s, string_split(rule, '-')[2] AS e
  FROM tag_catalog WHERE pid IN (14, 30, 35, 51)
)
SELECT a.pid AS model_id, a.id AS rule_a, c.id AS rule_b
FROM b a JOIN b c ON a.pid = c.pid AND a.id < c.id
WHERE a.s IS NOT NULL AND a.e IS NOT NULL AND a.s <= a.e
  AND c.s IS NOT NULL AND c.e IS NOT NULL AND c.s <= c.e
  AND a.s <= c.e AND c.s <= a.e
