WITH e AS (
  SELECT DISTINCT ON (edit_id) * FROM order_edits WHERE action = 'add_item'),
n AS (
  SELECT e.order_id, list(e.item ORDER BY e.edit_ts, e.edit_id) AS new_items
  FROM e JOIN pos_orders p USING (order_id) GROUP BY e.order_id)
SELECT p.order_id,
  CASE WHEN n.new_items IS NULL THEN p.items ELSE list_concat(coalesce(p.items, []), n.new_items) END AS items,
  CAST(coalesce(len(n.new_items), 0) AS INTEGER) AS added
FROM pos_orders p LEFT JOIN n USING (order_id)
