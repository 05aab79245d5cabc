-- Unicode full case mapping: DuckDB maps one character to one, so the multi-character
-- mappings (İ lower-cases to i + U+0307; ß and the Latin ligatures upper-case to two or three
-- letters) are spelled out before lower/upper.
SELECT d.deal_date, r.person_id, upper(replace(replace(replace(replace(replace(replace(replace(replace(r.first_name, 'ß', 'SS'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) AS first_name, lower(replace(r.last_name, 'İ', 'i' || chr(775))) AS last_name,
  CASE WHEN r.first_name IS NULL OR r.last_name IS NULL THEN NULL ELSE substring(r.first_name, 1, 1) || substring(r.last_name, 1, 1) END AS initials, trim(d.customer_name, chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)) AS customer_name,
  d.amount_dollars, d.amount_dollars * 1.19 AS amount_euros
FROM reps r LEFT JOIN rep_deals d ON r.person_id = d.person_id
