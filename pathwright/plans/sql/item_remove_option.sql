WITH i AS (
  SELECT order_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS it
  FROM pos_orders)
SELECT order_id, item_pos, it.size AS size, it.variant AS variant,
  CASE WHEN it.options IS NULL THEN NULL
       ELSE list_filter(it.options, lambda x, k: k <> coalesce(list_position(it.options, 'Pepperoni'), 0)) END AS options
FROM i
