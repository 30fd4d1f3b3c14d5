-- Rows missing a required reference key.
SELECT 'null_plan_price_plan_id' AS check_name, CAST(count(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL SELECT 'null_subscription_required_columns', CAST(count(*) FILTER (WHERE user_account_id IS NULL OR plan_price_id IS NULL) AS BIGINT) FROM subscription
UNION ALL SELECT 'null_payment_subscription_id', CAST(count(*) FILTER (WHERE subscription_id IS NULL) AS BIGINT) FROM payment
UNION ALL SELECT 'null_document_metadata_required_columns', CAST(count(*) FILTER (WHERE user_account_id IS NULL OR document_setting_id IS NULL) AS BIGINT) FROM document_metadata
UNION ALL SELECT 'null_ai_request_required_columns', CAST(count(*) FILTER (WHERE user_account_id IS NULL OR document_metadata_id IS NULL) AS BIGINT) FROM ai_request
UNION ALL SELECT 'null_ad_impression_user_account_id', CAST(count(*) FILTER (WHERE user_account_id IS NULL) AS BIGINT) FROM ad_impression
