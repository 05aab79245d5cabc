SELECT r.person_id, CASE WHEN r.first_name IS NULL OR r.last_name IS NULL THEN NULL ELSE substring(r.first_name, 1, 1) || substring(r.last_name, 1, 1) END AS initials FROM reps r
