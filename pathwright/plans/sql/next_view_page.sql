WITH o AS (
  SELECT *, lead(page_type, 1, '0') OVER w AS _next, row_number() OVER w AS _rn
  FROM page_views WINDOW w AS (PARTITION BY session_final_id ORDER BY event_ts, hit_seq, hit_id, datepartition)),
v AS (
  SELECT session_final_id, unique_view_id, first(_next ORDER BY _rn DESC) AS next_view_page
  FROM o GROUP BY session_final_id, unique_view_id)
SELECT o.hit_id, o.datepartition, o.session_final_id, o.unique_view_id, o.page_type, v.next_view_page
FROM o JOIN v USING (session_final_id, unique_view_id)
