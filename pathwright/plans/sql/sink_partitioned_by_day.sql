SELECT * FROM page_views
