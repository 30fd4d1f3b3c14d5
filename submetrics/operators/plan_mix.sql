-- Accounts and share per plan and interval held at midnight of 2024-12-31.
WITH terms AS (
    SELECT s.subscription_id, s.user_account_id, s.plan_start_date, s.plan_end_date, s.plan_status,
           p.plan_name, pp.billing_interval, pp.plan_id
    FROM subscription s JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id
    JOIN plan p ON p.plan_id = pp.plan_id
), cur AS (
 SELECT user_account_id, plan_name, billing_interval,
  row_number() OVER (PARTITION BY user_account_id ORDER BY plan_start_date DESC, subscription_id DESC) AS rn
 FROM terms WHERE plan_status <> 'canceled' AND plan_start_date <= TIMESTAMP '2024-12-31 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00' < plan_end_date
), u AS (
 SELECT coalesce(c.plan_name, 'none') AS plan_name, coalesce(c.billing_interval, 'none') AS billing_interval
 FROM user_account a LEFT JOIN cur c ON c.user_account_id = a.user_account_id AND c.rn = 1
)
SELECT plan_name, billing_interval, CAST(count(*) AS BIGINT), count(*) / (SELECT count(*) FROM user_account) FROM u GROUP BY 1, 2
