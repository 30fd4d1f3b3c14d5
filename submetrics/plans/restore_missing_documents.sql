-- Documents that requests name but nobody stored, then one per user for requests that name none.
WITH req AS (SELECT DISTINCT * FROM ai_request
), named AS (
    SELECT document_metadata_id AS id, arg_min(user_account_id, (request_time, ai_request_id)) AS u,
           min(request_time) AS a, max(request_time) AS b, count(*) AS n
    FROM req WHERE document_metadata_id IS NOT NULL
      AND document_metadata_id NOT IN (SELECT document_metadata_id FROM document_metadata) GROUP BY 1
), top AS (
    SELECT coalesce(max(id), 0) AS id
    FROM (SELECT id FROM named UNION ALL SELECT document_metadata_id FROM document_metadata)
), unnamed AS (
    SELECT (SELECT id FROM top) + row_number() OVER (ORDER BY user_account_id) AS id, user_account_id AS u,
           min(request_time) AS a, max(request_time) AS b, count(*) AS n
    FROM req WHERE document_metadata_id IS NULL GROUP BY user_account_id
)
SELECT id, u, (SELECT min(document_setting_id) FROM document_setting WHERE document_type = 'general' AND tone = 'neutral'), a, b, n
FROM (SELECT * FROM named UNION ALL SELECT * FROM unnamed)
