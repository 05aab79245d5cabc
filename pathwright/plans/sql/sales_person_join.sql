SELECT r.person_id, r.first_name, r.last_name, d.deal_date, d.customer_name, d.amount_dollars
FROM reps r LEFT JOIN rep_deals d ON r.person_id = d.person_id
