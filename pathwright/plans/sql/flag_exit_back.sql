SELECT hit_id, datepartition, exit_interaction,
  coalesce(lower(exit_interaction) = 'back', false) AS is_back
FROM page_views
