-- NULLs in every required column of the eleven tables.
SELECT 'ad_impression' AS table_name, 'not_null:ad_impression_id' AS rule_name, CAST(count(*) FILTER (WHERE ad_impression_id IS NULL) AS BIGINT) AS offending_rows FROM ad_impression
UNION ALL
SELECT 'ad_impression' AS table_name, 'not_null:user_account_id' AS rule_name, CAST(count(*) FILTER (WHERE user_account_id IS NULL) AS BIGINT) AS offending_rows FROM ad_impression
UNION ALL
SELECT 'ad_impression' AS table_name, 'not_null:event_type' AS rule_name, CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS offending_rows FROM ad_impression
UNION ALL
SELECT 'ad_impression' AS table_name, 'not_null:impression_date' AS rule_name, CAST(count(*) FILTER (WHERE impression_date IS NULL) AS BIGINT) AS offending_rows FROM ad_impression
UNION ALL
SELECT 'ai_request' AS table_name, 'not_null:ai_request_id' AS rule_name, CAST(count(*) FILTER (WHERE ai_request_id IS NULL) AS BIGINT) AS offending_rows FROM ai_request
UNION ALL
SELECT 'ai_request' AS table_name, 'not_null:user_account_id' AS rule_name, CAST(count(*) FILTER (WHERE user_account_id IS NULL) AS BIGINT) AS offending_rows FROM ai_request
UNION ALL
SELECT 'ai_request' AS table_name, 'not_null:document_metadata_id' AS rule_name, CAST(count(*) FILTER (WHERE document_metadata_id IS NULL) AS BIGINT) AS offending_rows FROM ai_request
UNION ALL
SELECT 'ai_request' AS table_name, 'not_null:request_type' AS rule_name, CAST(count(*) FILTER (WHERE request_type IS NULL) AS BIGINT) AS offending_rows FROM ai_request
UNION ALL
SELECT 'ai_request' AS table_name, 'not_null:context_length' AS rule_name, CAST(count(*) FILTER (WHERE context_length IS NULL) AS BIGINT) AS offending_rows FROM ai_request
UNION ALL
SELECT 'ai_request' AS table_name, 'not_null:request_time' AS rule_name, CAST(count(*) FILTER (WHERE request_time IS NULL) AS BIGINT) AS offending_rows FROM ai_request
UNION ALL
SELECT 'document_metadata' AS table_name, 'not_null:document_metadata_id' AS rule_name, CAST(count(*) FILTER (WHERE document_metadata_id IS NULL) AS BIGINT) AS offending_rows FROM document_metadata
UNION ALL
SELECT 'document_metadata' AS table_name, 'not_null:user_account_id' AS rule_name, CAST(count(*) FILTER (WHERE user_account_id IS NULL) AS BIGINT) AS offending_rows FROM document_metadata
UNION ALL
SELECT 'document_metadata' AS table_name, 'not_null:document_setting_id' AS rule_name, CAST(count(*) FILTER (WHERE document_setting_id IS NULL) AS BIGINT) AS offending_rows FROM document_metadata
UNION ALL
SELECT 'document_metadata' AS table_name, 'not_null:created_date' AS rule_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS offending_rows FROM document_metadata
UNION ALL
SELECT 'document_metadata' AS table_name, 'not_null:last_modified_date' AS rule_name, CAST(count(*) FILTER (WHERE last_modified_date IS NULL) AS BIGINT) AS offending_rows FROM document_metadata
UNION ALL
SELECT 'document_setting' AS table_name, 'not_null:document_setting_id' AS rule_name, CAST(count(*) FILTER (WHERE document_setting_id IS NULL) AS BIGINT) AS offending_rows FROM document_setting
UNION ALL
SELECT 'document_setting' AS table_name, 'not_null:document_type' AS rule_name, CAST(count(*) FILTER (WHERE document_type IS NULL) AS BIGINT) AS offending_rows FROM document_setting
UNION ALL
SELECT 'document_setting' AS table_name, 'not_null:target_audience' AS rule_name, CAST(count(*) FILTER (WHERE target_audience IS NULL) AS BIGINT) AS offending_rows FROM document_setting
UNION ALL
SELECT 'document_setting' AS table_name, 'not_null:tone' AS rule_name, CAST(count(*) FILTER (WHERE tone IS NULL) AS BIGINT) AS offending_rows FROM document_setting
UNION ALL
SELECT 'feature' AS table_name, 'not_null:feature_id' AS rule_name, CAST(count(*) FILTER (WHERE feature_id IS NULL) AS BIGINT) AS offending_rows FROM feature
UNION ALL
SELECT 'feature' AS table_name, 'not_null:feature_name' AS rule_name, CAST(count(*) FILTER (WHERE feature_name IS NULL) AS BIGINT) AS offending_rows FROM feature
UNION ALL
SELECT 'payment' AS table_name, 'not_null:payment_id' AS rule_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS offending_rows FROM payment
UNION ALL
SELECT 'payment' AS table_name, 'not_null:subscription_id' AS rule_name, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS offending_rows FROM payment
UNION ALL
SELECT 'payment' AS table_name, 'not_null:amount' AS rule_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS offending_rows FROM payment
UNION ALL
SELECT 'payment' AS table_name, 'not_null:currency_code' AS rule_name, CAST(count(*) FILTER (WHERE currency_code IS NULL) AS BIGINT) AS offending_rows FROM payment
UNION ALL
SELECT 'payment' AS table_name, 'not_null:payment_date' AS rule_name, CAST(count(*) FILTER (WHERE payment_date IS NULL) AS BIGINT) AS offending_rows FROM payment
UNION ALL
SELECT 'payment' AS table_name, 'not_null:payment_status' AS rule_name, CAST(count(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) AS offending_rows FROM payment
UNION ALL
SELECT 'plan' AS table_name, 'not_null:plan_id' AS rule_name, CAST(count(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS offending_rows FROM plan
UNION ALL
SELECT 'plan' AS table_name, 'not_null:plan_name' AS rule_name, CAST(count(*) FILTER (WHERE plan_name IS NULL) AS BIGINT) AS offending_rows FROM plan
UNION ALL
SELECT 'plan' AS table_name, 'not_null:is_active' AS rule_name, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS offending_rows FROM plan
UNION ALL
SELECT 'plan_feature' AS table_name, 'not_null:plan_id' AS rule_name, CAST(count(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS offending_rows FROM plan_feature
UNION ALL
SELECT 'plan_feature' AS table_name, 'not_null:feature_id' AS rule_name, CAST(count(*) FILTER (WHERE feature_id IS NULL) AS BIGINT) AS offending_rows FROM plan_feature
UNION ALL
SELECT 'plan_feature' AS table_name, 'not_null:is_enabled' AS rule_name, CAST(count(*) FILTER (WHERE is_enabled IS NULL) AS BIGINT) AS offending_rows FROM plan_feature
UNION ALL
SELECT 'plan_price' AS table_name, 'not_null:plan_price_id' AS rule_name, CAST(count(*) FILTER (WHERE plan_price_id IS NULL) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'plan_price' AS table_name, 'not_null:plan_id' AS rule_name, CAST(count(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'plan_price' AS table_name, 'not_null:price' AS rule_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'plan_price' AS table_name, 'not_null:billing_interval' AS rule_name, CAST(count(*) FILTER (WHERE billing_interval IS NULL) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'plan_price' AS table_name, 'not_null:currency_code' AS rule_name, CAST(count(*) FILTER (WHERE currency_code IS NULL) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'plan_price' AS table_name, 'not_null:effective_date' AS rule_name, CAST(count(*) FILTER (WHERE effective_date IS NULL) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'plan_price' AS table_name, 'not_null:is_enabled' AS rule_name, CAST(count(*) FILTER (WHERE is_enabled IS NULL) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'subscription' AS table_name, 'not_null:subscription_id' AS rule_name, CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) AS offending_rows FROM subscription
UNION ALL
SELECT 'subscription' AS table_name, 'not_null:user_account_id' AS rule_name, CAST(count(*) FILTER (WHERE user_account_id IS NULL) AS BIGINT) AS offending_rows FROM subscription
UNION ALL
SELECT 'subscription' AS table_name, 'not_null:plan_price_id' AS rule_name, CAST(count(*) FILTER (WHERE plan_price_id IS NULL) AS BIGINT) AS offending_rows FROM subscription
UNION ALL
SELECT 'subscription' AS table_name, 'not_null:plan_start_date' AS rule_name, CAST(count(*) FILTER (WHERE plan_start_date IS NULL) AS BIGINT) AS offending_rows FROM subscription
UNION ALL
SELECT 'subscription' AS table_name, 'not_null:plan_end_date' AS rule_name, CAST(count(*) FILTER (WHERE plan_end_date IS NULL) AS BIGINT) AS offending_rows FROM subscription
UNION ALL
SELECT 'subscription' AS table_name, 'not_null:next_renewal' AS rule_name, CAST(count(*) FILTER (WHERE next_renewal IS NULL) AS BIGINT) AS offending_rows FROM subscription
UNION ALL
SELECT 'subscription' AS table_name, 'not_null:plan_status' AS rule_name, CAST(count(*) FILTER (WHERE plan_status IS NULL) AS BIGINT) AS offending_rows FROM subscription
UNION ALL
SELECT 'user_account' AS table_name, 'not_null:user_account_id' AS rule_name, CAST(count(*) FILTER (WHERE user_account_id IS NULL) AS BIGINT) AS offending_rows FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'not_null:username' AS rule_name, CAST(count(*) FILTER (WHERE username IS NULL) AS BIGINT) AS offending_rows FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'not_null:email' AS rule_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS offending_rows FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'not_null:password_hash' AS rule_name, CAST(count(*) FILTER (WHERE password_hash IS NULL) AS BIGINT) AS offending_rows FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'not_null:created_date' AS rule_name, CAST(count(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS offending_rows FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'not_null:last_login_date' AS rule_name, CAST(count(*) FILTER (WHERE last_login_date IS NULL) AS BIGINT) AS offending_rows FROM user_account
