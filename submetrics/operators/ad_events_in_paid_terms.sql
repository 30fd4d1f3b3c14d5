-- Ad events inside a non-free term of the same user, both ends included.
SELECT a.ad_impression_id, a.user_account_id, a.event_type, a.impression_date, s.subscription_id, p.plan_name
FROM ad_impression a JOIN subscription s ON s.user_account_id = a.user_account_id
JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id JOIN plan p ON p.plan_id = pp.plan_id
WHERE lower(p.plan_name) <> 'free' AND a.impression_date BETWEEN s.plan_start_date AND s.plan_end_date
