-- First charge of every Pro term at list price, if due by midnight of 2024-12-31.
SELECT s.subscription_id, 1 AS charge_number, s.plan_start_date, pp.price, pp.currency_code
FROM subscription s JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id JOIN plan p ON p.plan_id = pp.plan_id
WHERE p.plan_name = 'Pro' AND s.plan_start_date <= TIMESTAMP '2024-12-31 00:00:00'
