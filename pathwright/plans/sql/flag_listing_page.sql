SELECT hit_id, datepartition, page_type,
  coalesce(page_type IN ('listing', 'search', 'category'), false) AS is_listing_page
FROM page_views
