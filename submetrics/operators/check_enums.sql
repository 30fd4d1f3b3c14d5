-- Non-NULL values outside the fixed vocabularies.
SELECT 'plan_price' AS table_name, 'enum:billing_interval' AS rule_name, CAST(count(*) FILTER (WHERE billing_interval NOT IN ('monthly', 'yearly')) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'subscription' AS table_name, 'enum:plan_status' AS rule_name, CAST(count(*) FILTER (WHERE plan_status NOT IN ('active', 'canceled', 'past_due')) AS BIGINT) AS offending_rows FROM subscription
UNION ALL
SELECT 'payment' AS table_name, 'enum:payment_status' AS rule_name, CAST(count(*) FILTER (WHERE payment_status NOT IN ('succeeded', 'failed', 'pending')) AS BIGINT) AS offending_rows FROM payment
UNION ALL
SELECT 'ai_request' AS table_name, 'enum:request_type' AS rule_name, CAST(count(*) FILTER (WHERE request_type NOT IN ('feedback', 'suggestion', 'rewrite')) AS BIGINT) AS offending_rows FROM ai_request
UNION ALL
SELECT 'document_setting' AS table_name, 'enum:document_type' AS rule_name, CAST(count(*) FILTER (WHERE document_type NOT IN ('general', 'social_media_post', 'creative_writing', 'article', 'report', 'email')) AS BIGINT) AS offending_rows FROM document_setting
UNION ALL
SELECT 'document_setting' AS table_name, 'enum:tone' AS rule_name, CAST(count(*) FILTER (WHERE tone NOT IN ('formal', 'informal', 'neutral', 'friendly', 'professional')) AS BIGINT) AS offending_rows FROM document_setting
UNION ALL
SELECT 'ad_impression' AS table_name, 'enum:event_type' AS rule_name, CAST(count(*) FILTER (WHERE event_type NOT IN ('impression', 'click')) AS BIGINT) AS offending_rows FROM ad_impression
