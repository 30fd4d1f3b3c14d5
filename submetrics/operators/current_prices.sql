-- Enabled prices with their plan name, effective dates ignored.
SELECT p.plan_name, pp.billing_interval, pp.plan_price_id, pp.price, pp.currency_code
FROM plan_price pp JOIN plan p ON p.plan_id = pp.plan_id WHERE pp.is_enabled
