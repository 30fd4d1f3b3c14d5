-- Each term against the user's previous term, and cancellations.
WITH s AS (
 SELECT s.subscription_id, s.user_account_id, s.plan_status, pp.plan_id,
  CASE pp.billing_interval WHEN 'monthly' THEN pp.price * 12 WHEN 'yearly' THEN pp.price END AS yearly,
  lag(s.subscription_id) OVER w AS prev_id, lag(pp.plan_id) OVER w AS prev_plan,
  lag(CASE pp.billing_interval WHEN 'monthly' THEN pp.price * 12 WHEN 'yearly' THEN pp.price END) OVER w AS prev_yearly
 FROM subscription s LEFT JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id
 WINDOW w AS (PARTITION BY s.user_account_id ORDER BY s.plan_start_date, s.subscription_id)
)
SELECT subscription_id, user_account_id, prev_id,
 CASE WHEN prev_id IS NULL THEN 'new' WHEN plan_id IS NULL OR prev_plan IS NULL THEN NULL
  WHEN plan_id = prev_plan THEN 'renewal' WHEN yearly > prev_yearly THEN 'upgrade' ELSE 'downgrade' END,
 coalesce(plan_status = 'canceled', false)
FROM s
