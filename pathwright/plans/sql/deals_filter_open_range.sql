SELECT * FROM rep_deals WHERE amount_dollars > 600 AND amount_dollars < 5000
