-- Stored terms, and those that active subscriptions lack up to the end of 2024.
WITH latest AS (
    SELECT * FROM subscription
    QUALIFY row_number() OVER (PARTITION BY user_account_id ORDER BY plan_start_date DESC, subscription_id DESC) = 1
), due AS (
    SELECT l.user_account_id, greatest(l.next_renewal, l.plan_end_date) AS r,
           CASE WHEN pp.billing_interval = 'yearly' THEN 12 ELSE 1 END AS step,
           (SELECT n.plan_price_id FROM plan_price n WHERE n.is_enabled AND n.plan_id = pp.plan_id
              AND n.billing_interval = pp.billing_interval AND n.currency_code = pp.currency_code
            ORDER BY n.effective_date DESC, n.plan_price_id DESC LIMIT 1) AS price_id
    FROM latest l JOIN plan_price pp USING (plan_price_id) JOIN plan USING (plan_id)
    WHERE l.plan_status = 'active' AND plan.is_active AND l.plan_start_date < greatest(l.next_renewal, l.plan_end_date)
), added AS (
    SELECT user_account_id, price_id, r + to_months(CAST(k * step AS INTEGER)) AS s, r + to_months(CAST((k + 1) * step AS INTEGER)) AS e
    FROM due, range(0, 600) g(k)
    WHERE price_id IS NOT NULL AND r <= TIMESTAMP '2024-12-31' AND r + to_months(CAST(k * step AS INTEGER)) <= TIMESTAMP '2024-12-31'
)
SELECT subscription_id, user_account_id, plan_price_id, plan_start_date, plan_end_date, next_renewal, plan_status, false AS is_new
FROM subscription
UNION ALL
SELECT (SELECT max(subscription_id) FROM subscription) + row_number() OVER (ORDER BY s, user_account_id),
       user_account_id, price_id, s, e, e, 'active', true
FROM added
