SELECT * FROM rep_deals WHERE amount_dollars > 100
