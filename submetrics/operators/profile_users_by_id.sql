-- Segment and tier of each account from inclusive id cut points.
SELECT user_account_id,
       CASE WHEN user_account_id <= 5000 THEN 'light' WHEN user_account_id <= 8500 THEN 'moderate' ELSE 'heavy' END,
       CASE WHEN user_account_id <= 8000 THEN 'free' WHEN user_account_id <= 9500 THEN 'pro_monthly' ELSE 'pro_yearly' END
FROM user_account
