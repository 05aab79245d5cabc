WITH clean AS (
  SELECT DISTINCT * FROM shop_orders s
  WHERE s.payment_time_utc IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM shop_orders t
    WHERE t.payment_time_utc IS NOT NULL
      AND t.order_id IS NOT DISTINCT FROM s.order_id AND t.created_time_utc IS NOT DISTINCT FROM s.created_time_utc
      AND t.product_id IS NOT DISTINCT FROM s.product_id AND t.user_id IS NOT DISTINCT FROM s.user_id
      AND t.store_id IS NOT DISTINCT FROM s.store_id AND t.country IS NOT DISTINCT FROM s.country
      AND t.gmv IS NOT DISTINCT FROM s.gmv AND t.datepartition IS NOT DISTINCT FROM s.datepartition)),
p AS (SELECT product_id, sum(CAST(gmv AS DECIMAL(18,2))) AS g FROM clean
      WHERE payment_time_utc IS NOT NULL GROUP BY product_id HAVING sum(CAST(gmv AS DECIMAL(18,2))) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY g DESC, product_id) AS INTEGER) AS product_rank, product_id,
  CAST(g AS DOUBLE) AS paid_gmv
FROM p ORDER BY g DESC, product_id LIMIT 20
