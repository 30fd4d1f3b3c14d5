-- Linear and flat-tier cost of each AI request.
SELECT ai_request_id, user_account_id, request_time, context_length,
 CASE WHEN context_length <= 1000 THEN 'small' WHEN context_length <= 10000 THEN 'medium' ELSE 'large' END,
 CAST(0.01 + context_length * 0.00001 AS DECIMAL(14, 5)),
 CAST(CASE WHEN context_length <= 1000 THEN 0.01 WHEN context_length <= 10000 THEN 0.03 ELSE 0.08 END AS DECIMAL(4, 2))
FROM ai_request
