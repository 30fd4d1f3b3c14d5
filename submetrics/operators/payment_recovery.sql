-- Failed attempts with a succeeded attempt on the same term within seven days, by month, plan and interval.
WITH terms AS (
    SELECT s.subscription_id, p.plan_name, pp.billing_interval
    FROM subscription s JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id JOIN plan p ON p.plan_id = pp.plan_id
), failed AS (
    SELECT f.payment_id, f.subscription_id, f.payment_date, t.plan_name, t.billing_interval,
           EXISTS (SELECT 1 FROM payment w WHERE w.subscription_id = f.subscription_id AND w.payment_status = 'succeeded'
                   AND w.payment_date > f.payment_date AND w.payment_date <= f.payment_date + INTERVAL 7 DAY) AS recovered
    FROM payment f JOIN terms t ON t.subscription_id = f.subscription_id
    WHERE f.payment_status = 'failed'
)
SELECT CAST(date_trunc('month', payment_date) AS DATE), plan_name, billing_interval, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE recovered) AS BIGINT), count(*) FILTER (WHERE recovered) / count(*)
FROM failed GROUP BY 1, 2, 3
