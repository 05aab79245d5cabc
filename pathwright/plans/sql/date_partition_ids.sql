WITH s AS (
  SELECT session_final_id,
    CAST(strftime(CAST(min(event_ts) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS DATE) AS d0,
    CAST(strftime(CAST(max(event_ts) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS DATE) AS d1
  FROM page_views GROUP BY 1),
e AS (SELECT session_final_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM s WHERE d0 <= d1)
SELECT session_final_id, day, strftime(day, '%Y%m%d') AS partition_id FROM e
