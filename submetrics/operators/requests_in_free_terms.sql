-- AI requests inside a free term of the same user, both ends included.
SELECT r.ai_request_id, r.user_account_id, r.request_time, r.context_length, s.subscription_id
FROM ai_request r JOIN subscription s ON s.user_account_id = r.user_account_id
JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id JOIN plan p ON p.plan_id = pp.plan_id
WHERE lower(p.plan_name) = 'free' AND r.request_time BETWEEN s.plan_start_date AND s.plan_end_date
