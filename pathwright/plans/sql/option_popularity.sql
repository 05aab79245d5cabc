WITH i AS (
  SELECT order_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS it
  FROM pos_orders),
o AS (SELECT order_id, item_pos, unnest(it.options) AS option FROM i)
SELECT option, count(*) AS occurrences, count(DISTINCT (order_id, item_pos)) AS items, count(DISTINCT order_id) AS orders
FROM o GROUP BY option
