-- Succeeded revenue per month by the plan view against the user view.
WITH pv AS (
 SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month_ref, sum(p.amount) AS r FROM payment p
 JOIN subscription s ON s.subscription_id = p.subscription_id JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id
 JOIN plan pl ON pl.plan_id = pp.plan_id WHERE p.payment_status = 'succeeded' GROUP BY 1
), uv AS (
 SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month_ref, sum(p.amount) AS r FROM payment p
 JOIN subscription s ON s.subscription_id = p.subscription_id WHERE p.payment_status = 'succeeded' GROUP BY 1
)
SELECT coalesce(pv.month_ref, uv.month_ref), CAST(coalesce(pv.r, 0) AS DECIMAL(20, 2)), CAST(coalesce(uv.r, 0) AS DECIMAL(20, 2)),
 CAST(coalesce(uv.r, 0) - coalesce(pv.r, 0) AS DECIMAL(20, 2))
FROM pv FULL JOIN uv ON pv.month_ref = uv.month_ref
