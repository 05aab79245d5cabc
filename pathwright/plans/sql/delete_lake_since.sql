SELECT * FROM page_views WHERE datepartition < DATE '2026-03-20'
