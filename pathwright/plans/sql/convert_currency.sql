SELECT person_id, amount_dollars, amount_dollars * 1.19 AS amount_euros FROM rep_deals
