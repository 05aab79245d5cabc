WITH rule_pairs AS (
  SELECT rule_id, view_type AS r_type, view_subtype AS r_subtype, alt_view_types AS r_alt,
         unnest(list_distinct(tracker_ids)) AS r_tracker, page_label
  FROM virtual_page_rules),
matches AS (
  SELECT p.*, r.rule_id, r.page_label
  FROM page_views p JOIN rule_pairs r
    ON p.tracker_id = r.r_tracker
   AND coalesce((p.view_type = r.r_type AND p.view_subtype = r.r_subtype), false)
       OR (p.tracker_id = r.r_tracker AND coalesce(list_contains(r.r_alt, p.view_type), false))),
virtual_rows AS (
  SELECT hit_id, session_final_id, unique_view_id || '#' || page_label AS unique_view_id, user_id, event_ts,
         hit_seq, page_label AS page_type, view_type, view_subtype, tracker_id, exit_interaction, page_url,
         country, platform, datepartition, true AS is_virtual, rule_id
  FROM matches)
SELECT hit_id, session_final_id, unique_view_id, user_id, event_ts, hit_seq, page_type, view_type, view_subtype, tracker_id, exit_interaction, page_url, country, platform, datepartition, false AS is_virtual FROM page_views
UNION ALL
SELECT hit_id, session_final_id, unique_view_id, user_id, event_ts, hit_seq, page_type, view_type, view_subtype, tracker_id, exit_interaction, page_url, country, platform, datepartition, is_virtual FROM virtual_rows
