-- Out-of-order timestamps, and renewals before midnight of 2024-12-31.
SELECT 'user_last_login_before_created' AS check_name, CAST(count(*) FILTER (WHERE last_login_date < created_date) AS BIGINT) AS offending_rows FROM user_account
UNION ALL SELECT 'document_last_modified_before_created', CAST(count(*) FILTER (WHERE last_modified_date < created_date) AS BIGINT) FROM document_metadata
UNION ALL SELECT 'subscription_end_not_after_start', CAST(count(*) FILTER (WHERE plan_end_date <= plan_start_date) AS BIGINT) FROM subscription
UNION ALL SELECT 'subscription_renewal_before_start', CAST(count(*) FILTER (WHERE next_renewal < plan_start_date) AS BIGINT) FROM subscription
UNION ALL SELECT 'subscription_renewal_in_the_past', CAST(count(*) FILTER (WHERE next_renewal < TIMESTAMP '2024-12-31 00:00:00') AS BIGINT) FROM subscription
