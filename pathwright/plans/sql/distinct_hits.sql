SELECT DISTINCT * FROM page_views
