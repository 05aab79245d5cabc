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
  FROM matches),
union_rows AS (
  SELECT hit_id, session_final_id, unique_view_id, user_id, event_ts, hit_seq, page_type, view_type, view_subtype, tracker_id, exit_interaction, page_url, country, platform, datepartition, false AS is_virtual FROM page_views
  UNION ALL
  SELECT hit_id, session_final_id, unique_view_id, user_id, event_ts, hit_seq, page_type, view_type, view_subtype, tracker_id, exit_interaction, page_url, country, platform, datepartition, is_virtual FROM virtual_rows),
ordered AS (
  SELECT *,
    lead(page_type, 1, '0') OVER w AS _next,
    row_number() OVER w AS _rn
  FROM union_rows
  WINDOW w AS (PARTITION BY session_final_id
               ORDER BY event_ts, hit_seq, hit_id, datepartition, is_virtual, page_type NULLS FIRST)),
view_exit AS (
  SELECT session_final_id, unique_view_id,
         first(page_type ORDER BY _rn DESC) AS last_page,
         first(_next ORDER BY _rn DESC) AS next_view_page
  FROM ordered GROUP BY session_final_id, unique_view_id),
journey AS (
  SELECT DISTINCT u.*, v.next_view_page,
    coalesce(regexp_full_match(lower(u.view_type), 'listing.*navigation')
             AND regexp_full_match(lower(u.view_subtype), 'listing.*refine'), false) AS is_filter,
    coalesce(u.page_type IN ('listing', 'search', 'category'), false) AS is_listing_page,
    coalesce(lower(u.exit_interaction) = 'back', false) AS is_back,
    coalesce(lower(u.exit_interaction) = 'background', false) AS is_background
  FROM union_rows u JOIN view_exit v USING (session_final_id, unique_view_id)),
brands AS (SELECT DISTINCT user_id, brand_id FROM user_brands),
visits AS (
  SELECT user_id, session_final_id, datepartition,
    bool_or(coalesce(lower(trim(page_type)) IN ('listing', 'search', 'category'), false)) AS l,
    bool_or(coalesce(lower(trim(page_type)) = 'product', false)) AS p,
    bool_or(coalesce(lower(trim(page_type)) = 'bag', false)) AS g
  FROM journey WHERE user_id IS NOT NULL GROUP BY ALL),
per_session AS (
  SELECT b.brand_id, v.datepartition, v.session_final_id, bool_or(l) AS l, bool_or(p) AS p, bool_or(g) AS g
  FROM visits v JOIN brands b USING (user_id) GROUP BY ALL)
SELECT brand_id, datepartition, count(*) AS sessions, count(*) FILTER (WHERE l) AS listing_sessions,
  count(*) FILTER (WHERE p) AS product_sessions, count(*) FILTER (WHERE g) AS bag_sessions
FROM per_session GROUP BY ALL
