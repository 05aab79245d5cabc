SELECT country, CAST(sum(CAST(gmv AS DECIMAL(18,2))) AS DOUBLE) AS gmv
FROM shop_orders WHERE payment_time_utc IS NOT NULL GROUP BY country
