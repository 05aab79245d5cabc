SELECT CAST(hit_id AS VARCHAR) AS hit_id, session_final_id, unique_view_id, user_id,
  strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS event_ts, CAST(hit_seq AS VARCHAR) AS hit_seq,
  page_type, view_type, view_subtype, tracker_id, exit_interaction, page_url, country, platform,
  strftime(datepartition, '%Y-%m-%d') AS datepartition
FROM page_views
