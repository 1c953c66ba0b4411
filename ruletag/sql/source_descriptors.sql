-- Every model's descriptor split into its five fields, with a validity flag.
WITH p AS (
  SELECT id, rule, string_split(rule, '##') AS pieces FROM tag_catalog WHERE level = 4
),
v AS (
  SELECT id, rule, pieces,
    list_transform(['inType', 'esNodes', 'esIndex', 'esType', 'selectFields'],
      lambda k: list_transform(list_filter(pieces, lambda x: starts_with(x, k || '=')),
                               lambda x: substr(x, strpos(x, '=') + 1))[-1]) AS vals
  FROM p
)
SELECT id,
  vals[1] AS inType, vals[2] AS esNodes, vals[3] AS esIndex, vals[4] AS esType,
  regexp_replace(vals[3], '/_doc$', '') AS source,
  list_transform(string_split(vals[5], ','), lambda f: trim(f, ' ')) AS fields,
  coalesce(rule IS NOT NULL
    AND len(list_filter(pieces, lambda x: strpos(x, '=') = 0)) = 0
    AND len(list_filter(pieces, lambda x: split_part(x, '=', 1) NOT IN ('inType', 'esNodes', 'esIndex', 'esType', 'selectFields'))) = 0
    AND len(list_filter(vals, lambda x: x IS NULL)) = 0, false) AS valid
FROM v
