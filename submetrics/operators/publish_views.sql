-- Rows of each of the five published views.
SELECT 'vw_subscription_enriched' AS view_name, CAST(count(*) AS BIGINT) AS row_count
FROM subscription s JOIN user_account u ON u.user_account_id = s.user_account_id
JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id JOIN plan pl ON pl.plan_id = pp.plan_id
UNION ALL SELECT 'vw_monthly_revenue_by_plan', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT date_trunc('month', p.payment_date), pl.plan_name, pp.billing_interval, p.currency_code
    FROM payment p JOIN subscription s ON s.subscription_id = p.subscription_id
    JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id JOIN plan pl ON pl.plan_id = pp.plan_id
    WHERE p.payment_status = 'succeeded')
UNION ALL SELECT 'vw_monthly_ai_cost_by_user', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT user_account_id, date_trunc('month', request_time) FROM ai_request)
UNION ALL SELECT 'vw_monthly_ad_revenue_by_user', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT user_account_id, date_trunc('month', impression_date) FROM ad_impression)
UNION ALL SELECT 'vw_monthly_user_profitability', CAST(count(*) AS BIGINT) FROM (
    SELECT s.user_account_id, date_trunc('month', p.payment_date) FROM payment p
    JOIN subscription s ON s.subscription_id = p.subscription_id WHERE p.payment_status = 'succeeded'
    UNION SELECT user_account_id, date_trunc('month', request_time) FROM ai_request
    UNION SELECT user_account_id, date_trunc('month', impression_date) FROM ad_impression)
