-- Documents with at least one reason they cannot be used.
SELECT doc_id, id, reasons FROM (
  SELECT d.doc_id, d.id,
    list_sort(list_filter([
      CASE WHEN d.id IS NULL THEN 'null_id' END,
      CASE WHEN d.gender IS NULL OR NOT EXISTS (
             SELECT 1 FROM tag_catalog r WHERE r.pid = 4 AND r.rule = CAST(d.gender AS VARCHAR))
           THEN 'unmatched_gender' END,
      CASE WHEN d.birthday IS NOT NULL
            AND NOT regexp_full_match(replace(substr(d.birthday, 1, 10), '-', ''), '[0-9]{8}')
           THEN 'bad_birth_key' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM user_docs d
) WHERE len(reasons) > 0
