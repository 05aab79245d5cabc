SELECT * FROM shop_orders WHERE datepartition >= DATE '2026-03-15'
