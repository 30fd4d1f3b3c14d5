-- Usage score per account and its percentile segment.
WITH scores AS (
    SELECT u.user_account_id,
           CAST(coalesce((SELECT sum(coalesce(word_count, 0)) FROM document_metadata d WHERE d.user_account_id = u.user_account_id), 0)
              + coalesce((SELECT sum(context_length) FROM ai_request r WHERE r.user_account_id = u.user_account_id), 0) AS BIGINT) AS usage_score
    FROM user_account u
), cum AS (
    SELECT usage_score AS v, sum(count(*)) OVER (ORDER BY usage_score) AS c FROM scores GROUP BY 1
), cuts AS (
    SELECT (SELECT min(v) FROM cum WHERE c >= 0.50 * (SELECT count(*) FROM scores)) AS c50,
           (SELECT min(v) FROM cum WHERE c >= 0.85 * (SELECT count(*) FROM scores)) AS c85
), seg AS (
    SELECT s.user_account_id, s.usage_score,
           CASE WHEN s.usage_score <= c.c50 THEN 'light' WHEN s.usage_score <= c.c85 THEN 'moderate' ELSE 'heavy' END AS segment
    FROM scores s, cuts c
)
SELECT user_account_id, usage_score, segment FROM seg
