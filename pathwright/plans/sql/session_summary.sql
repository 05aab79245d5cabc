WITH d AS (SELECT DISTINCT * FROM page_views)
SELECT session_final_id, min(user_id) AS user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
  (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration_seconds,
  count(DISTINCT hit_id) AS hits, count(DISTINCT unique_view_id) AS views,
  count(*) FILTER (WHERE lower(exit_interaction) = 'back') AS back_exits,
  min(datepartition) AS first_day, max(datepartition) AS last_day
FROM d GROUP BY session_final_id
