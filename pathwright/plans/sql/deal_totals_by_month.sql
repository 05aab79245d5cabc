SELECT person_id, CAST(date_trunc('month', deal_date) AS DATE) AS month, count(*) AS deals,
  CAST(sum(CAST(amount_dollars AS DECIMAL(18,2))) AS DOUBLE) AS sum_dollars,
  CAST(sum(CAST(amount_dollars AS DECIMAL(18,2)) * 1.19) AS DOUBLE) AS sum_euros,
  CAST(sum(CAST(amount_dollars AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_dollars,
  CAST(sum(CAST(amount_dollars AS DECIMAL(18,2)) * 1.19) AS DOUBLE) / count(*) AS avg_euros
FROM rep_deals GROUP BY ALL
