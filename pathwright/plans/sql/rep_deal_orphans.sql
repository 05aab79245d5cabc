SELECT person_id, count(*) AS deals, CAST(sum(CAST(amount_dollars AS DECIMAL(18,2))) AS DOUBLE) AS sum_dollars,
  min(deal_date) AS first_date, max(deal_date) AS last_date
FROM rep_deals WHERE person_id NOT IN (SELECT person_id FROM reps) GROUP BY person_id
