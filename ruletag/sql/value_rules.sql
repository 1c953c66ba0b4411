-- Direct children of the gender model.
SELECT id, rule FROM tag_catalog WHERE pid = 4
