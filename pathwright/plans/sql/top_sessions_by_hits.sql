WITH s AS (
  SELECT session_final_id, count(DISTINCT hit_id) AS hits FROM page_views GROUP BY 1),
t AS (SELECT count(DISTINCT hit_id) AS total FROM page_views)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, session_final_id) AS INTEGER) AS hit_rank,
  session_final_id, hits, hits / total AS share
FROM s, t ORDER BY hits DESC, session_final_id LIMIT 10
