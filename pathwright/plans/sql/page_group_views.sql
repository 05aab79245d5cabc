WITH m AS (
  SELECT lower(trim(page_type)) AS k, min(page_group) AS page_group
  FROM page_mapping WHERE page_group IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT * FROM page_views)
SELECT d.datepartition, m.page_group, count(*) AS hits
FROM d LEFT JOIN m ON lower(trim(d.page_type)) = m.k
GROUP BY ALL
