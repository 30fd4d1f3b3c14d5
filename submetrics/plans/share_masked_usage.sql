-- AI requests with stand-ins for their size (by the user's usage segment) and time, drawn from the request id.
WITH segments AS (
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
), ranges AS (
    SELECT * FROM (VALUES ('light', 300, 1999), ('moderate', 1000, 9999), ('heavy', 6000, 23999)) r(segment, low, high)
), drawn AS (
    SELECT r.*, d.created_date, low, high,
           CAST('0x' || substr(md5('size:' || r.ai_request_id), 1, 8) AS HUGEINT) AS size_draw,
           CAST('0x' || substr(md5('time:' || r.ai_request_id), 1, 8) AS HUGEINT) AS time_draw,
           CAST(floor(epoch_us(TIMESTAMP '2024-12-31' - d.created_date) / 1000000) AS HUGEINT) AS span
    FROM ai_request r LEFT JOIN document_metadata d USING (document_metadata_id)
    LEFT JOIN segments s ON s.user_account_id = r.user_account_id LEFT JOIN ranges USING (segment)
)
SELECT ai_request_id, user_account_id, document_metadata_id, request_type,
       CAST(low + ((size_draw * (high - low + 1)) >> 32) AS INTEGER) AS context_length,
       CASE WHEN created_date <= TIMESTAMP '2024-12-31'
            THEN created_date + to_seconds(CAST((time_draw * span) >> 32 AS BIGINT)) END AS request_time
FROM drawn
