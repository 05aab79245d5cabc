WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY session_final_id ORDER BY event_ts, hit_seq, hit_id, datepartition) AS _rn FROM page_views),
v AS (
  SELECT session_final_id, unique_view_id, first(page_type ORDER BY _rn DESC) AS last_view_page
  FROM o GROUP BY session_final_id, unique_view_id)
SELECT o.hit_id, o.datepartition, o.session_final_id, o.unique_view_id, o.page_type, v.last_view_page
FROM o JOIN v USING (session_final_id, unique_view_id)
