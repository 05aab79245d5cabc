WITH kept AS (
  SELECT hit_id, datepartition, session_final_id, lower(page_type) AS page_type, event_ts, hit_seq
  FROM page_views WHERE page_type IS NOT NULL)
SELECT hit_id, datepartition, session_final_id, page_type,
  lead(page_type, 1, '0') OVER (PARTITION BY session_final_id ORDER BY event_ts, hit_seq, hit_id, datepartition) AS next_page
FROM kept
