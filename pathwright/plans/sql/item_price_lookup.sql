WITH i AS (
  SELECT order_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS it
  FROM pos_orders)
SELECT order_id, item_pos, CAST(10 + coalesce(CASE it.size WHEN 'Small' THEN 0 WHEN 'Medium' THEN 1 WHEN 'Large' THEN 2 END, 0)
      + coalesce(CASE it.variant WHEN 'Regular' THEN 0 WHEN 'Thick' THEN 1 WHEN 'Thin' THEN 1 END, 0)
      + coalesce(list_sum(list_transform(it.options, lambda x: CASE WHEN x IN ('Cheese','Pepperoni','Sausage','Mushrooms') THEN 1 ELSE 0 END)), 0)
      AS DECIMAL(18,2)) AS price, CAST((CASE WHEN it.size IN ('Small','Medium','Large') THEN 0 ELSE 1 END)
      + (CASE WHEN it.variant IN ('Regular','Thick','Thin') THEN 0 ELSE 1 END)
      + coalesce(list_sum(list_transform(it.options, lambda x: CASE WHEN x IN ('Cheese','Pepperoni','Sausage','Mushrooms') THEN 0 ELSE 1 END)), 0)
      AS INTEGER) AS unpriced FROM i
