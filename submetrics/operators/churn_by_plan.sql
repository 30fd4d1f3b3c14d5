-- Canceled share of terms ending each month per plan and interval.
WITH terms AS (
    SELECT s.subscription_id, s.user_account_id, s.plan_start_date, s.plan_end_date, s.plan_status,
           p.plan_name, pp.billing_interval, pp.plan_id
    FROM subscription s JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id
    JOIN plan p ON p.plan_id = pp.plan_id
)
SELECT CAST(date_trunc('month', plan_end_date) AS DATE), plan_name, billing_interval, CAST(count(*) AS BIGINT),
 CAST(count(*) FILTER (WHERE plan_status = 'canceled') AS BIGINT),
 count(*) FILTER (WHERE plan_status = 'canceled') / count(*)
FROM terms GROUP BY 1, 2, 3
