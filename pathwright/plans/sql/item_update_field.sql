WITH i AS (
  SELECT order_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS it
  FROM pos_orders)
SELECT order_id, item_pos, CASE WHEN item_pos = 1 THEN 'Large' ELSE it.size END AS size, 'Thin' AS variant,
  it.options AS options FROM i
