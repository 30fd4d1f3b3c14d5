-- Rows whose non-NULL reference matches no parent key.
SELECT 'plan_price' AS table_name, 'foreign_key:plan_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM plan_price x WHERE x.plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plan y WHERE y.plan_id = x.plan_id)
UNION ALL
SELECT 'plan_feature' AS table_name, 'foreign_key:plan_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM plan_feature x WHERE x.plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plan y WHERE y.plan_id = x.plan_id)
UNION ALL
SELECT 'plan_feature' AS table_name, 'foreign_key:feature_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM plan_feature x WHERE x.feature_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feature y WHERE y.feature_id = x.feature_id)
UNION ALL
SELECT 'subscription' AS table_name, 'foreign_key:user_account_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM subscription x WHERE x.user_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_account y WHERE y.user_account_id = x.user_account_id)
UNION ALL
SELECT 'subscription' AS table_name, 'foreign_key:plan_price_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM subscription x WHERE x.plan_price_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plan_price y WHERE y.plan_price_id = x.plan_price_id)
UNION ALL
SELECT 'payment' AS table_name, 'foreign_key:subscription_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM payment x WHERE x.subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscription y WHERE y.subscription_id = x.subscription_id)
UNION ALL
SELECT 'document_metadata' AS table_name, 'foreign_key:user_account_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM document_metadata x WHERE x.user_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_account y WHERE y.user_account_id = x.user_account_id)
UNION ALL
SELECT 'document_metadata' AS table_name, 'foreign_key:document_setting_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM document_metadata x WHERE x.document_setting_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM document_setting y WHERE y.document_setting_id = x.document_setting_id)
UNION ALL
SELECT 'ai_request' AS table_name, 'foreign_key:user_account_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM ai_request x WHERE x.user_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_account y WHERE y.user_account_id = x.user_account_id)
UNION ALL
SELECT 'ai_request' AS table_name, 'foreign_key:document_metadata_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM ai_request x WHERE x.document_metadata_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM document_metadata y WHERE y.document_metadata_id = x.document_metadata_id)
UNION ALL
SELECT 'ad_impression' AS table_name, 'foreign_key:user_account_id' AS rule_name, CAST(count(*) AS BIGINT) AS offending_rows FROM ad_impression x WHERE x.user_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_account y WHERE y.user_account_id = x.user_account_id)
