SELECT hit_id, datepartition, session_final_id, page_type,
  lead(page_type, 1, '0') OVER (PARTITION BY session_final_id ORDER BY event_ts, hit_seq, hit_id, datepartition) AS next_page
FROM page_views
