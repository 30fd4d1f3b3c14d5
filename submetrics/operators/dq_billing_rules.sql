-- Malformed payment currencies, payments outside their term, currency unlike the price's.
SELECT 'invalid_payment_currency_code' AS check_name,
       CAST(count(*) FILTER (WHERE NOT regexp_full_match(currency_code, '[A-Z]{3}')) AS BIGINT) AS offending_rows FROM payment
UNION ALL SELECT 'payment_outside_subscription_period', CAST(count(*) AS BIGINT)
  FROM payment p JOIN subscription s ON s.subscription_id = p.subscription_id
 WHERE p.payment_date < s.plan_start_date OR p.payment_date > s.plan_end_date
UNION ALL SELECT 'payment_currency_mismatch_plan_currency', CAST(count(*) AS BIGINT)
  FROM payment p JOIN subscription s ON s.subscription_id = p.subscription_id
  JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id WHERE p.currency_code <> pp.currency_code
