WITH r AS (
  SELECT hit_id, datepartition, CASE
    WHEN CAST(event_ts AT TIME ZONE 'UTC' AS DATE) > datepartition THEN 'future_event'
    WHEN page_type IS NULL THEN 'missing_page'
    WHEN tracker_id IS NULL THEN 'missing_tracker'
    WHEN country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{2}') THEN 'bad_country'
    ELSE 'none' END AS reason
  FROM page_views)
SELECT * FROM r WHERE reason <> 'none'
