-- Free accounts reached by ads per month, with actual and assumed ad revenue.
WITH terms AS (
    SELECT s.subscription_id, s.user_account_id, s.plan_start_date, s.plan_end_date, s.plan_status,
           p.plan_name, pp.billing_interval, pp.plan_id
    FROM subscription s JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id
    JOIN plan p ON p.plan_id = pp.plan_id
), grid AS (
 SELECT CAST(unnest(generate_series(CAST(date_trunc('month', min(impression_date)) AS DATE),
   CAST(date_trunc('month', max(impression_date)) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month_ref FROM ad_impression
), h AS (
 SELECT u.user_account_id, g.month_ref, t.plan_name,
  row_number() OVER (PARTITION BY u.user_account_id, g.month_ref ORDER BY t.plan_start_date DESC, t.subscription_id DESC) AS rn
 FROM user_account u JOIN terms t ON t.user_account_id = u.user_account_id JOIN grid g
   ON t.plan_start_date < g.month_ref + INTERVAL 1 MONTH AND t.plan_end_date > g.month_ref
), free AS (
 SELECT user_account_id, month_ref FROM h WHERE rn = 1 AND lower(plan_name) = 'free'
), ev AS (
 SELECT user_account_id, CAST(date_trunc('month', impression_date) AS DATE) AS month_ref,
  count(*) FILTER (WHERE event_type = 'impression') AS imps FROM ad_impression GROUP BY 1, 2
), s AS (
 SELECT f.month_ref, count(*) AS free_users, count(e.imps) AS reached, coalesce(sum(e.imps), 0) AS imps
 FROM free f LEFT JOIN ev e ON e.user_account_id = f.user_account_id AND e.month_ref = f.month_ref GROUP BY 1
)
SELECT g.month_ref, CAST(coalesce(free_users, 0) AS BIGINT), CAST(coalesce(reached, 0) AS BIGINT),
 CASE WHEN free_users > 0 THEN 1 - reached / free_users END, CAST(coalesce(imps, 0) AS BIGINT),
 CASE WHEN free_users > 0 THEN imps / free_users END, CAST(coalesce(imps, 0) * 0.004 AS DECIMAL(20, 4)),
 CAST(coalesce(free_users, 0) * 50 * 0.65 * 0.004 AS DECIMAL(20, 4))
FROM grid g LEFT JOIN s USING (month_ref)
