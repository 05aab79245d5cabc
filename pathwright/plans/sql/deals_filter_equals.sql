SELECT * FROM rep_deals WHERE person_id = 1000000001
