-- Unicode full case mapping: DuckDB maps one character to one, so the multi-character
-- mappings (İ lower-cases to i + U+0307; ß and the Latin ligatures upper-case to two or three
-- letters) are spelled out before lower/upper.
WITH t AS (
  SELECT person_id, count(*) AS n, sum(CAST(amount_dollars AS DECIMAL(18,2))) AS s,
    sum(CAST(amount_dollars AS DECIMAL(18,2)) * 1.19) AS e
  FROM rep_deals GROUP BY person_id)
SELECT r.person_id, upper(replace(replace(replace(replace(replace(replace(replace(replace(r.first_name, 'ß', 'SS'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) AS first_name, lower(replace(r.last_name, 'İ', 'i' || chr(775))) AS last_name, CASE WHEN r.first_name IS NULL OR r.last_name IS NULL THEN NULL ELSE substring(r.first_name, 1, 1) || substring(r.last_name, 1, 1) END AS initials,
  CAST(t.s AS DOUBLE) AS sum_amount_dollars, CAST(t.e AS DOUBLE) AS sum_amount_euros,
  CAST(t.s AS DOUBLE) / t.n AS avg_amount_dollars, CAST(t.e AS DOUBLE) / t.n AS avg_amount_euros
FROM reps r LEFT JOIN t ON r.person_id = t.person_id
