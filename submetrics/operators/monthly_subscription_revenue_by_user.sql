-- Succeeded payments per user and payment month, cash basis.
SELECT
    s.user_account_id,
    CAST(date_trunc('month', p.payment_date) AS DATE) AS month_ref,
    CAST(sum(p.amount) AS DECIMAL(20, 2)) AS subscription_revenue
FROM payment p
JOIN subscription s ON s.subscription_id = p.subscription_id
WHERE p.payment_status = 'succeeded'
GROUP BY 1, 2
