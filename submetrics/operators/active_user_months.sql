-- Distinct user-month keys of succeeded payments, AI requests and ad events.
SELECT s.user_account_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month_ref
FROM payment p JOIN subscription s ON s.subscription_id = p.subscription_id
WHERE p.payment_status = 'succeeded'
UNION
SELECT user_account_id, CAST(date_trunc('month', request_time) AS DATE) FROM ai_request
UNION
SELECT user_account_id, CAST(date_trunc('month', impression_date) AS DATE) FROM ad_impression
