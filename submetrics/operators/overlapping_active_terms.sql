-- Pairs of one user's live terms where each starts strictly before the other ends.
SELECT a.user_account_id, a.subscription_id AS first_subscription_id, b.subscription_id AS second_subscription_id,
       greatest(a.plan_start_date, b.plan_start_date) AS overlap_start,
       least(a.plan_end_date, b.plan_end_date) AS overlap_end
FROM subscription a JOIN subscription b
  ON a.user_account_id = b.user_account_id AND a.subscription_id < b.subscription_id
 AND a.plan_start_date < b.plan_end_date AND b.plan_start_date < a.plan_end_date
WHERE a.plan_status IN ('active', 'past_due') AND b.plan_status IN ('active', 'past_due')
