-- Impressions per user-month and their revenue at 4 per 1,000; clicks earn nothing.
SELECT
    user_account_id,
    CAST(date_trunc('month', impression_date) AS DATE) AS month_ref,
    CAST(count(*) FILTER (WHERE event_type = 'impression') AS BIGINT) AS impressions,
    CAST(count(*) FILTER (WHERE event_type = 'impression') * 0.004 AS DECIMAL(20, 4)) AS estimated_ad_revenue
FROM ad_impression
GROUP BY 1, 2
