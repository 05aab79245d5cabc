SELECT deal_date AS SALES_DATE, person_id AS PERSON_ID, customer_name AS CUSTOMER_NAME, amount_dollars AS SALES_IN_DOLLARS FROM rep_deals
