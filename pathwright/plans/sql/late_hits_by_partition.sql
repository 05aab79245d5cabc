WITH d AS (SELECT DISTINCT * FROM page_views),
f AS (SELECT hit_id, min(datepartition) AS first_dp FROM d GROUP BY hit_id)
SELECT d.datepartition, count(*) AS hits,
  count(*) FILTER (WHERE CAST(d.event_ts AT TIME ZONE 'UTC' AS DATE) < d.datepartition) AS late_hits,
  CAST(max(greatest(d.datepartition - CAST(d.event_ts AT TIME ZONE 'UTC' AS DATE), 0)) AS INTEGER) AS max_delay_days,
  count(*) FILTER (WHERE d.datepartition > f.first_dp) AS resent_hits
FROM d JOIN f USING (hit_id) GROUP BY d.datepartition
