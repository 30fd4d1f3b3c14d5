-- List price version in force at each payment's time.
WITH pay AS (
 SELECT p.payment_id, p.payment_date, p.amount, s.plan_price_id AS subscribed, pp.plan_id, pp.billing_interval, pp.currency_code
 FROM payment p JOIN subscription s ON s.subscription_id = p.subscription_id JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id
), c AS (
 SELECT pay.payment_id, v.plan_price_id, v.price,
  row_number() OVER (PARTITION BY pay.payment_id ORDER BY v.effective_date DESC, v.plan_price_id DESC) AS rn
 FROM pay JOIN plan_price v ON v.plan_id = pay.plan_id AND v.billing_interval = pay.billing_interval
  AND v.currency_code = pay.currency_code AND v.effective_date <= pay.payment_date
)
SELECT pay.payment_id, pay.subscribed, c.plan_price_id, c.price, pay.amount FROM pay LEFT JOIN c ON c.payment_id = pay.payment_id AND c.rn = 1
