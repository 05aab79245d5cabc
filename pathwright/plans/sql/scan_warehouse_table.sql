SELECT * FROM user_brands
