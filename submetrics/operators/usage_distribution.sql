-- Exact discrete quantiles of requests and characters per account.
WITH u AS (
 SELECT a.user_account_id, count(r.user_account_id) AS requests, coalesce(sum(r.context_length), 0) AS chars
 FROM user_account a LEFT JOIN ai_request r ON r.user_account_id = a.user_account_id GROUP BY 1
), q AS (SELECT unnest([0.0, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]) AS q)
, cr AS (SELECT requests AS v, sum(count(*)) OVER (ORDER BY requests) AS c FROM u GROUP BY 1),
 cc AS (SELECT chars AS v, sum(count(*)) OVER (ORDER BY chars) AS c FROM u GROUP BY 1)
SELECT 'requests', CAST(q AS DOUBLE), CAST((SELECT min(v) FROM cr WHERE c >= q * (SELECT count(*) FROM u)) AS BIGINT) FROM q
UNION ALL SELECT 'context_characters', CAST(q AS DOUBLE), CAST((SELECT min(v) FROM cc WHERE c >= q * (SELECT count(*) FROM u)) AS BIGINT) FROM q
