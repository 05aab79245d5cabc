-- Unicode full case mapping: DuckDB maps one character to one, so the multi-character
-- mappings (İ lower-cases to i + U+0307; ß and the Latin ligatures upper-case to two or three
-- letters) are spelled out before lower/upper.
SELECT person_id, upper(replace(replace(replace(replace(replace(replace(replace(replace(first_name, 'ß', 'SS'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) AS first_upper, lower(replace(last_name, 'İ', 'i' || chr(775))) AS last_lower FROM reps
