WITH t AS (
  SELECT customer.address.city AS city,
    CASE WHEN items IS NULL THEN NULL
         ELSE coalesce(list_sum(list_transform(items, lambda it: 10 + coalesce(len(it.options), 0))), 0) END AS total
  FROM pos_orders)
SELECT city, count(*) AS orders, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS revenue FROM t GROUP BY city
