-- Customers tagged by their last order, number of orders and total spend.
WITH figures AS (
  SELECT o_custkey AS userId, strftime(max(o_orderdate), '%Y%m%d') AS last_order, count(*) AS orders,
         round(sum(CAST(CASE WHEN o_totalprice IS NULL OR isnan(CAST(o_totalprice AS DOUBLE)) THEN 0 ELSE o_totalprice END AS DECIMAL(28, 6))), 2) AS spend
  FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
), rules AS (
  SELECT CAST(id AS VARCHAR) AS tag, pid, string_split(rule, '-')[1] AS a, string_split(rule, '-')[2] AS b FROM model_catalog WHERE pid IN (110, 120, 130)
)
SELECT userId, array_to_string(list_sort(list_distinct(list(tag))), ',') AS tagsId
FROM figures JOIN rules ON CASE pid
  WHEN 110 THEN last_order BETWEEN a AND b
  WHEN 120 THEN orders BETWEEN CAST(a AS DOUBLE) AND CAST(b AS DOUBLE)
  ELSE spend BETWEEN CAST(a AS DECIMAL(28, 2)) AND CAST(b AS DECIMAL(28, 2)) END
GROUP BY userId
