WITH i AS (
  SELECT order_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS it
  FROM pos_orders)
SELECT order_id, item_pos, CAST(10 + coalesce(len(it.options), 0) AS DECIMAL(18,2)) AS price FROM i
