SELECT * FROM reps WHERE contains(first_name, 'ka')
