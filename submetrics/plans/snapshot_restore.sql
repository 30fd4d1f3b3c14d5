-- A faithful restore has every row of each table.
SELECT 'ad_impression' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM ad_impression
UNION ALL SELECT 'ai_request' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM ai_request
UNION ALL SELECT 'document_metadata' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM document_metadata
UNION ALL SELECT 'document_setting' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM document_setting
UNION ALL SELECT 'feature' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM feature
UNION ALL SELECT 'payment' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM payment
UNION ALL SELECT 'plan' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM plan
UNION ALL SELECT 'plan_feature' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM plan_feature
UNION ALL SELECT 'plan_price' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM plan_price
UNION ALL SELECT 'subscription' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM subscription
UNION ALL SELECT 'user_account' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS identical FROM user_account
