-- First-subscription cohorts holding a term k months later, as of 2024-12-31.
WITH terms AS (
    SELECT s.subscription_id, s.user_account_id, s.plan_start_date, s.plan_end_date, s.plan_status,
           p.plan_name, pp.billing_interval, pp.plan_id
    FROM subscription s JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id
    JOIN plan p ON p.plan_id = pp.plan_id
), firsts AS (
 SELECT user_account_id, CAST(date_trunc('month', plan_start_date) AS DATE) AS cohort_month, plan_name,
  row_number() OVER (PARTITION BY user_account_id ORDER BY plan_start_date, subscription_id) AS rn FROM terms
), c AS (
 SELECT cohort_month, plan_name, count(*) AS cohort_users FROM firsts WHERE rn = 1 GROUP BY 1, 2
), grid AS (
 SELECT c.*, k FROM c, range(0, 1000) r(k) WHERE c.cohort_month + to_months(CAST(k AS INTEGER)) <= DATE '2024-12-01'
)
, x AS (SELECT g.*, CAST((SELECT count(DISTINCT f.user_account_id) FROM firsts f JOIN terms t ON t.user_account_id = f.user_account_id
   WHERE f.rn = 1 AND f.cohort_month = g.cohort_month AND f.plan_name = g.plan_name
     AND t.plan_start_date < g.cohort_month + to_months(CAST(g.k + 1 AS INTEGER)) AND t.plan_end_date > g.cohort_month + to_months(CAST(g.k AS INTEGER))) AS BIGINT) AS kept
 FROM grid g)
SELECT cohort_month, plan_name, CAST(k AS INTEGER), CAST(cohort_users AS BIGINT), kept, kept / cohort_users FROM x
