SELECT hit_id, datepartition, view_type, view_subtype,
  coalesce(regexp_full_match(lower(view_type), 'listing.*navigation')
           AND regexp_full_match(lower(view_subtype), 'listing.*refine'), false) AS is_filter
FROM page_views
