SELECT order_id, CAST(len(items) AS INTEGER) AS item_count,
  CAST(CASE WHEN items IS NULL THEN NULL
       ELSE coalesce(list_sum(list_transform(items, lambda it: 10 + coalesce(len(it.options), 0))), 0) END AS DECIMAL(18,2)) AS total
FROM pos_orders
