WITH clean AS (
  SELECT DISTINCT * FROM shop_orders WHERE payment_time_utc IS NOT NULL),
lines AS (SELECT row_number() OVER () AS line, * FROM clean),
hits AS (SELECT DISTINCT * FROM page_views),
touches AS (
  SELECT l.line, h.session_final_id, h.page_type, h.event_ts
  FROM lines l JOIN hits h ON h.user_id = l.user_id AND h.event_ts <= l.created_time_utc
  QUALIFY row_number() OVER (PARTITION BY l.line ORDER BY h.event_ts DESC, h.hit_seq DESC, h.hit_id DESC, h.datepartition DESC) = 1),
entries AS (
  SELECT session_final_id, page_type FROM hits
  QUALIFY row_number() OVER (PARTITION BY session_final_id ORDER BY event_ts, hit_seq, hit_id, datepartition) = 1)
SELECT l.order_id, l.product_id, l.user_id, l.created_time_utc, l.gmv, t.session_final_id, t.page_type AS last_page,
       e.page_type AS entry_page, (epoch_us(l.created_time_utc) - epoch_us(t.event_ts)) / 1e6 AS seconds_before
FROM lines l LEFT JOIN touches t USING (line) LEFT JOIN entries e ON e.session_final_id = t.session_final_id
