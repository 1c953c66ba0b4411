-- Problems of every model and value rule.
WITH models AS (
  SELECT m.id,
    list_sort(list_filter([
      CASE WHEN m.rule IS NULL
             OR len(list_filter(string_split(m.rule, '##'), lambda p: strpos(p, '=') = 0)) > 0
             OR len(list_filter(string_split(m.rule, '##'),
                    lambda p: split_part(p, '=', 1) NOT IN ('inType', 'esNodes', 'esIndex', 'esType', 'selectFields'))) > 0
             OR len(list_distinct(list_transform(string_split(m.rule, '##'), lambda p: split_part(p, '=', 1)))) < 5
           THEN 'bad_descriptor' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM tag_catalog c WHERE c.pid = m.id) THEN 'no_rules' END,
      CASE WHEN EXISTS (SELECT 1 FROM tag_catalog c WHERE c.pid = m.id AND c.rule IS NOT NULL
                        GROUP BY c.rule HAVING count(*) > 1) THEN 'duplicate_values' END
    ], lambda x: x IS NOT NULL)) AS problems
  FROM tag_catalog m WHERE m.level = 4
),
vals AS (
  SELECT v.id,
    list_sort(list_filter([
      CASE WHEN NOT EXISTS (SELECT 1 FROM tag_catalog c WHERE c.id = v.pid) THEN 'missing_parent' END,
      CASE WHEN v.rule IS NULL THEN 'null_rule' END
    ], lambda x: x IS NOT NULL)) AS problems
  FROM tag_catalog v WHERE v.level = 5
)
SELECT id, 'model' AS kind, problems, len(problems) = 0 AS valid FROM models
UNION ALL
SELECT id, 'value', problems, len(problems) = 0 FROM vals
