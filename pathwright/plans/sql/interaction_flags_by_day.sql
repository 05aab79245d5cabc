WITH d AS (SELECT DISTINCT * FROM page_views)
SELECT datepartition, count(*) AS hits, count(DISTINCT session_final_id) AS sessions,
  count(*) FILTER (WHERE regexp_full_match(lower(view_type), 'listing.*navigation')
                     AND regexp_full_match(lower(view_subtype), 'listing.*refine')) AS filter_hits,
  count(*) FILTER (WHERE page_type IN ('listing', 'search', 'category')) AS listing_hits,
  count(*) FILTER (WHERE lower(exit_interaction) = 'back') AS back_exits,
  count(*) FILTER (WHERE lower(exit_interaction) = 'background') AS background_exits
FROM d GROUP BY datepartition
