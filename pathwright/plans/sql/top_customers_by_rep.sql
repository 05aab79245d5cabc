WITH t AS (
  SELECT person_id, trim(customer_name, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)) AS customer_name, sum(CAST(amount_dollars AS DECIMAL(18,2))) AS total
  FROM rep_deals WHERE customer_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY total DESC, customer_name) AS rk FROM t)
SELECT person_id, CAST(rk AS INTEGER) AS customer_rank, customer_name, CAST(total AS DOUBLE) AS total_dollars
FROM r WHERE rk <= 3
