-- AI requests, characters and cost per user-month; cost rounded once per group.
SELECT
    user_account_id,
    CAST(date_trunc('month', request_time) AS DATE) AS month_ref,
    CAST(count(*) AS BIGINT) AS total_requests,
    CAST(sum(context_length) AS BIGINT) AS total_context_length,
    CAST(round(sum(0.01 + context_length * 0.00001), 4) AS DECIMAL(12, 4)) AS estimated_ai_cost
FROM ai_request
GROUP BY 1, 2
