-- Succeeded payments recognised over their billing interval's months, in whole cents.
WITH pay AS (
    SELECT CAST(p.amount * 100 AS BIGINT) AS cents, p.currency_code, pl.plan_name, pp.billing_interval,
           CAST(date_trunc('month', p.payment_date) AS DATE) AS first_month,
           CASE WHEN pp.billing_interval = 'yearly' THEN 12 ELSE 1 END AS n
    FROM payment p JOIN subscription s ON s.subscription_id = p.subscription_id
    JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id JOIN plan pl ON pl.plan_id = pp.plan_id
    WHERE p.payment_status = 'succeeded'
), parts AS (
    SELECT CAST(first_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month_ref, plan_name, billing_interval, currency_code,
           CASE WHEN k = 0 THEN cents - CAST(floor(cents / n) AS BIGINT) * (n - 1) ELSE CAST(floor(cents / n) AS BIGINT) END AS c
    FROM pay, range(0, 12) r(k) WHERE k < n
)
SELECT month_ref, plan_name, billing_interval, currency_code, CAST(sum(c) / 100 AS DECIMAL(20, 2)),
       CAST(count(*) AS BIGINT)
FROM parts GROUP BY 1, 2, 3, 4
