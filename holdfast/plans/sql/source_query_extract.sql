SELECT user_id, age, gender, city FROM app_users WHERE age >= 14 AND age <= 75
