-- Requests by non-owners or before their document; ad events in paid terms; requests in free terms.
SELECT 'ai_request_user_document_owner_mismatch' AS check_name, CAST(count(*) AS BIGINT) AS offending_rows
  FROM ai_request r JOIN document_metadata d ON d.document_metadata_id = r.document_metadata_id
 WHERE d.user_account_id IS NOT NULL AND d.user_account_id <> r.user_account_id
UNION ALL SELECT 'ai_request_before_document_created', CAST(count(*) AS BIGINT)
  FROM ai_request r JOIN document_metadata d ON d.document_metadata_id = r.document_metadata_id
 WHERE r.request_time < d.created_date
UNION ALL SELECT 'ad_events_for_paid_users', CAST(count(*) AS BIGINT)
  FROM ad_impression a JOIN subscription s ON s.user_account_id = a.user_account_id
  JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id JOIN plan p ON p.plan_id = pp.plan_id
 WHERE lower(p.plan_name) <> 'free' AND a.impression_date BETWEEN s.plan_start_date AND s.plan_end_date
UNION ALL SELECT 'ai_requests_for_free_users', CAST(count(*) AS BIGINT)
  FROM ai_request r JOIN subscription s ON s.user_account_id = r.user_account_id
  JOIN plan_price pp ON pp.plan_price_id = s.plan_price_id JOIN plan p ON p.plan_id = pp.plan_id
 WHERE lower(p.plan_name) = 'free' AND r.request_time BETWEEN s.plan_start_date AND s.plan_end_date
