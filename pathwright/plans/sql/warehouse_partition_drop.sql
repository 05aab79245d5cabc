SELECT * FROM page_views WHERE datepartition NOT BETWEEN DATE '2026-03-05' AND DATE '2026-03-07'
