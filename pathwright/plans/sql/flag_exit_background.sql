SELECT hit_id, datepartition, exit_interaction,
  coalesce(lower(exit_interaction) = 'background', false) AS is_background
FROM page_views
