-- Rows where a CHECK rule is false; unknown passes.
SELECT 'user_account' AS table_name, 'ck_user_account_last_login_after_created' AS rule_name, CAST(count(*) FILTER (WHERE NOT (last_login_date >= created_date)) AS BIGINT) AS offending_rows FROM user_account
UNION ALL
SELECT 'document_metadata' AS table_name, 'ck_document_metadata_modified_after_created' AS rule_name, CAST(count(*) FILTER (WHERE NOT (last_modified_date >= created_date)) AS BIGINT) AS offending_rows FROM document_metadata
UNION ALL
SELECT 'subscription' AS table_name, 'ck_subscription_dates_order' AS rule_name, CAST(count(*) FILTER (WHERE NOT (plan_end_date > plan_start_date)) AS BIGINT) AS offending_rows FROM subscription
UNION ALL
SELECT 'subscription' AS table_name, 'ck_subscription_renewal_after_start' AS rule_name, CAST(count(*) FILTER (WHERE NOT (next_renewal >= plan_start_date)) AS BIGINT) AS offending_rows FROM subscription
UNION ALL
SELECT 'plan_price' AS table_name, 'ck_plan_price_currency_code_format' AS rule_name, CAST(count(*) FILTER (WHERE NOT (regexp_full_match(currency_code, '[A-Z]{3}'))) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'payment' AS table_name, 'ck_payment_currency_code_format' AS rule_name, CAST(count(*) FILTER (WHERE NOT (regexp_full_match(currency_code, '[A-Z]{3}'))) AS BIGINT) AS offending_rows FROM payment
UNION ALL
SELECT 'plan_feature' AS table_name, 'ck_plan_feature_limits_nonnegative' AS rule_name, CAST(count(*) FILTER (WHERE NOT ((daily_limit IS NULL OR daily_limit >= 0) AND (monthly_limit IS NULL OR monthly_limit >= 0))) AS BIGINT) AS offending_rows FROM plan_feature
UNION ALL
SELECT 'plan_feature' AS table_name, 'ck_plan_feature_disabled_has_no_limits' AS rule_name, CAST(count(*) FILTER (WHERE NOT (is_enabled OR (daily_limit IS NULL AND monthly_limit IS NULL))) AS BIGINT) AS offending_rows FROM plan_feature
