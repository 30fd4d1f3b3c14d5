-- Rows of each table in name order.
SELECT 'ad_impression' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ad_impression
UNION ALL SELECT 'ai_request' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ai_request
UNION ALL SELECT 'document_metadata' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM document_metadata
UNION ALL SELECT 'document_setting' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM document_setting
UNION ALL SELECT 'feature' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM feature
UNION ALL SELECT 'payment' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payment
UNION ALL SELECT 'plan' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM plan
UNION ALL SELECT 'plan_feature' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM plan_feature
UNION ALL SELECT 'plan_price' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM plan_price
UNION ALL SELECT 'subscription' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM subscription
UNION ALL SELECT 'user_account' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM user_account
ORDER BY table_name
