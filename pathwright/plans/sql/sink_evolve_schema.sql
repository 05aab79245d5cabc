SELECT *, CASE WHEN datepartition >= DATE '2026-03-15' THEN upper(platform) END AS platform_upper FROM page_views
