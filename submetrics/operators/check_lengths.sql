-- Strings longer than their limit in characters.
SELECT 'user_account' AS table_name, 'length:username' AS rule_name, CAST(count(*) FILTER (WHERE length(username) > 50) AS BIGINT) AS offending_rows FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'length:email' AS rule_name, CAST(count(*) FILTER (WHERE length(email) > 50) AS BIGINT) AS offending_rows FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'length:password_hash' AS rule_name, CAST(count(*) FILTER (WHERE length(password_hash) > 255) AS BIGINT) AS offending_rows FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'length:telephone' AS rule_name, CAST(count(*) FILTER (WHERE length(telephone) > 20) AS BIGINT) AS offending_rows FROM user_account
UNION ALL
SELECT 'plan' AS table_name, 'length:plan_name' AS rule_name, CAST(count(*) FILTER (WHERE length(plan_name) > 50) AS BIGINT) AS offending_rows FROM plan
UNION ALL
SELECT 'plan_price' AS table_name, 'length:currency_code' AS rule_name, CAST(count(*) FILTER (WHERE length(currency_code) > 3) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'feature' AS table_name, 'length:feature_name' AS rule_name, CAST(count(*) FILTER (WHERE length(feature_name) > 50) AS BIGINT) AS offending_rows FROM feature
UNION ALL
SELECT 'payment' AS table_name, 'length:currency_code' AS rule_name, CAST(count(*) FILTER (WHERE length(currency_code) > 3) AS BIGINT) AS offending_rows FROM payment
UNION ALL
SELECT 'document_setting' AS table_name, 'length:target_audience' AS rule_name, CAST(count(*) FILTER (WHERE length(target_audience) > 50) AS BIGINT) AS offending_rows FROM document_setting
