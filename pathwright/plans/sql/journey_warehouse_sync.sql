SELECT * FROM page_views
WHERE hit_id % 2 = 1 AND datepartition NOT BETWEEN DATE '2026-03-10' AND DATE '2026-03-20'
UNION ALL
SELECT * FROM page_views WHERE datepartition BETWEEN DATE '2026-03-10' AND DATE '2026-03-20'
