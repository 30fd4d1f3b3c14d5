-- Child rows whose reference matches no parent row; NULL references are orphans.
SELECT 'orphan_plan_price_plan_id' AS check_name, CAST(count(*) AS BIGINT) AS offending_rows
  FROM plan_price c WHERE NOT EXISTS (SELECT 1 FROM plan p WHERE p.plan_id = c.plan_id)
UNION ALL SELECT 'orphan_subscription_user_account_id', CAST(count(*) AS BIGINT)
  FROM subscription c WHERE NOT EXISTS (SELECT 1 FROM user_account p WHERE p.user_account_id = c.user_account_id)
UNION ALL SELECT 'orphan_subscription_plan_price_id', CAST(count(*) AS BIGINT)
  FROM subscription c WHERE NOT EXISTS (SELECT 1 FROM plan_price p WHERE p.plan_price_id = c.plan_price_id)
UNION ALL SELECT 'orphan_payment_subscription_id', CAST(count(*) AS BIGINT)
  FROM payment c WHERE NOT EXISTS (SELECT 1 FROM subscription p WHERE p.subscription_id = c.subscription_id)
UNION ALL SELECT 'orphan_document_metadata_user_account_id', CAST(count(*) AS BIGINT)
  FROM document_metadata c WHERE NOT EXISTS (SELECT 1 FROM user_account p WHERE p.user_account_id = c.user_account_id)
UNION ALL SELECT 'orphan_document_metadata_document_setting_id', CAST(count(*) AS BIGINT)
  FROM document_metadata c WHERE NOT EXISTS (SELECT 1 FROM document_setting p WHERE p.document_setting_id = c.document_setting_id)
UNION ALL SELECT 'orphan_ai_request_user_account_id', CAST(count(*) AS BIGINT)
  FROM ai_request c WHERE NOT EXISTS (SELECT 1 FROM user_account p WHERE p.user_account_id = c.user_account_id)
UNION ALL SELECT 'orphan_ai_request_document_metadata_id', CAST(count(*) AS BIGINT)
  FROM ai_request c WHERE NOT EXISTS (SELECT 1 FROM document_metadata p WHERE p.document_metadata_id = c.document_metadata_id)
UNION ALL SELECT 'orphan_ad_impression_user_account_id', CAST(count(*) AS BIGINT)
  FROM ad_impression c WHERE NOT EXISTS (SELECT 1 FROM user_account p WHERE p.user_account_id = c.user_account_id)
