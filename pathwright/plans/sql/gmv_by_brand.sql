WITH clean AS (
  SELECT DISTINCT * FROM shop_orders s
  WHERE s.payment_time_utc IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM shop_orders t
    WHERE t.payment_time_utc IS NOT NULL
      AND t.order_id IS NOT DISTINCT FROM s.order_id AND t.created_time_utc IS NOT DISTINCT FROM s.created_time_utc
      AND t.product_id IS NOT DISTINCT FROM s.product_id AND t.user_id IS NOT DISTINCT FROM s.user_id
      AND t.store_id IS NOT DISTINCT FROM s.store_id AND t.country IS NOT DISTINCT FROM s.country
      AND t.gmv IS NOT DISTINCT FROM s.gmv AND t.datepartition IS NOT DISTINCT FROM s.datepartition)),
b AS (SELECT DISTINCT user_id, brand_id FROM user_brands)
SELECT b.brand_id, CAST(sum(CAST(c.gmv AS DECIMAL(18,2))) AS DOUBLE) AS paid_gmv, count(*) AS lines
FROM clean c LEFT JOIN b ON c.user_id = b.user_id
WHERE c.payment_time_utc IS NOT NULL GROUP BY b.brand_id
