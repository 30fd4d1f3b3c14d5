-- Malformed price currencies, disabled entitlements with limits, several enabled prices per interval.
SELECT 'invalid_plan_price_currency_code' AS check_name,
       CAST(count(*) FILTER (WHERE NOT regexp_full_match(currency_code, '[A-Z]{3}')) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL SELECT 'plan_feature_disabled_with_limits',
       CAST(count(*) FILTER (WHERE NOT is_enabled AND (daily_limit IS NOT NULL OR monthly_limit IS NOT NULL)) AS BIGINT) FROM plan_feature
UNION ALL SELECT 'multiple_enabled_plan_price_per_interval',
       CAST((SELECT count(*) FROM (SELECT plan_id, billing_interval FROM plan_price WHERE is_enabled GROUP BY 1, 2 HAVING count(*) > 1)) AS BIGINT)
