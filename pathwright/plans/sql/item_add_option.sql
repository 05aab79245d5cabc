WITH i AS (
  SELECT order_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS it
  FROM pos_orders)
SELECT order_id, item_pos, it.size AS size, it.variant AS variant,
  list_append(coalesce(it.options, []::VARCHAR[]), 'Cheese') AS options
FROM i
