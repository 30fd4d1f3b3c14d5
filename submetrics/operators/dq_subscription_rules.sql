-- Users with several terms, overlapping live pairs, terms on disabled prices or retired plans.
SELECT 'user_has_multiple_subscriptions' AS check_name,
       CAST((SELECT count(*) FROM (SELECT user_account_id FROM subscription GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS offending_rows
UNION ALL SELECT 'overlapping_active_subscriptions_per_user', CAST(count(*) AS BIGINT)
  FROM subscription a JOIN subscription b
    ON a.user_account_id = b.user_account_id AND a.subscription_id < b.subscription_id
   AND a.plan_start_date < b.plan_end_date AND b.plan_start_date < a.plan_end_date
 WHERE a.plan_status IN ('active', 'past_due') AND b.plan_status IN ('active', 'past_due')
UNION ALL SELECT 'subscription_on_disabled_plan_price', CAST(count(*) AS BIGINT)
  FROM subscription s JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id WHERE NOT pp.is_enabled
UNION ALL SELECT 'subscription_on_inactive_plan', CAST(count(*) AS BIGINT)
  FROM subscription s JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id
  JOIN plan p ON p.plan_id = pp.plan_id WHERE NOT p.is_active
