-- Rows whose key is NULL or repeated; every row of a repeated key counts.
SELECT 'ad_impression' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR ad_impression_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT ad_impression_id, count(*) AS n FROM ad_impression GROUP BY ALL)
UNION ALL
SELECT 'ai_request' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR ai_request_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT ai_request_id, count(*) AS n FROM ai_request GROUP BY ALL)
UNION ALL
SELECT 'document_metadata' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR document_metadata_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT document_metadata_id, count(*) AS n FROM document_metadata GROUP BY ALL)
UNION ALL
SELECT 'document_setting' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR document_setting_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT document_setting_id, count(*) AS n FROM document_setting GROUP BY ALL)
UNION ALL
SELECT 'feature' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR feature_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT feature_id, count(*) AS n FROM feature GROUP BY ALL)
UNION ALL
SELECT 'payment' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR payment_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT payment_id, count(*) AS n FROM payment GROUP BY ALL)
UNION ALL
SELECT 'plan' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR plan_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT plan_id, count(*) AS n FROM plan GROUP BY ALL)
UNION ALL
SELECT 'plan_feature' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR plan_id IS NULL OR feature_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT plan_id, feature_id, count(*) AS n FROM plan_feature GROUP BY ALL)
UNION ALL
SELECT 'plan_price' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR plan_price_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT plan_price_id, count(*) AS n FROM plan_price GROUP BY ALL)
UNION ALL
SELECT 'subscription' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR subscription_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT subscription_id, count(*) AS n FROM subscription GROUP BY ALL)
UNION ALL
SELECT 'user_account' AS table_name, 'primary_key' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR user_account_id IS NULL), 0) AS BIGINT) AS offending_rows FROM (SELECT user_account_id, count(*) AS n FROM user_account GROUP BY ALL)
