SELECT page_type, page_group, CASE WHEN is_listing THEN 'true' WHEN NOT is_listing THEN 'false' END AS is_listing
FROM page_mapping
