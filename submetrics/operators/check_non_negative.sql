-- Values below zero.
SELECT 'plan_price' AS table_name, 'non_negative:price' AS rule_name, CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS offending_rows FROM plan_price
UNION ALL
SELECT 'payment' AS table_name, 'non_negative:amount' AS rule_name, CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS offending_rows FROM payment
UNION ALL
SELECT 'document_metadata' AS table_name, 'non_negative:word_count' AS rule_name, CAST(count(*) FILTER (WHERE word_count < 0) AS BIGINT) AS offending_rows FROM document_metadata
UNION ALL
SELECT 'ai_request' AS table_name, 'non_negative:context_length' AS rule_name, CAST(count(*) FILTER (WHERE context_length < 0) AS BIGINT) AS offending_rows FROM ai_request
