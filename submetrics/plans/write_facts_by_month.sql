-- Rows per table and calendar month of its event time.
SELECT 'payment' AS table_name, CAST(date_trunc('month', payment_date) AS DATE) AS month_ref, CAST(count(*) AS BIGINT) AS row_count FROM payment GROUP BY 2
UNION ALL SELECT 'ai_request' AS table_name, CAST(date_trunc('month', request_time) AS DATE) AS month_ref, CAST(count(*) AS BIGINT) AS row_count FROM ai_request GROUP BY 2
UNION ALL SELECT 'ad_impression' AS table_name, CAST(date_trunc('month', impression_date) AS DATE) AS month_ref, CAST(count(*) AS BIGINT) AS row_count FROM ad_impression GROUP BY 2
UNION ALL SELECT 'document_metadata' AS table_name, CAST(date_trunc('month', created_date) AS DATE) AS month_ref, CAST(count(*) AS BIGINT) AS row_count FROM document_metadata GROUP BY 2
UNION ALL SELECT 'subscription' AS table_name, CAST(date_trunc('month', plan_start_date) AS DATE) AS month_ref, CAST(count(*) AS BIGINT) AS row_count FROM subscription GROUP BY 2
