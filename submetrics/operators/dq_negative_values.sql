-- Rows with values strictly below zero.
SELECT 'negative_plan_price' AS check_name, CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL SELECT 'negative_payment_amount', CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) FROM payment
UNION ALL SELECT 'negative_ai_context_length', CAST(count(*) FILTER (WHERE context_length < 0) AS BIGINT) FROM ai_request
UNION ALL SELECT 'negative_document_word_count', CAST(count(*) FILTER (WHERE word_count < 0) AS BIGINT) FROM document_metadata
UNION ALL SELECT 'plan_feature_negative_limits', CAST(count(*) FILTER (WHERE daily_limit < 0 OR monthly_limit < 0) AS BIGINT) FROM plan_feature
