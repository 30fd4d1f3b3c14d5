-- The first request at which a priced term's AI cost reaches 25, 50 and 100 percent of its price.
WITH terms AS (
    SELECT s.*, pp.price FROM subscription s JOIN plan_price pp USING (plan_price_id) WHERE pp.price > 0
), placed AS (
    SELECT r.*, t.subscription_id, t.price
    FROM (SELECT DISTINCT ai_request_id, user_account_id, request_time, context_length FROM ai_request) r
    JOIN terms t ON t.user_account_id = r.user_account_id AND t.plan_start_date <= r.request_time AND r.request_time < t.plan_end_date
    QUALIFY row_number() OVER (PARTITION BY ai_request_id ORDER BY t.plan_start_date DESC, t.subscription_id DESC) = 1
), running AS (
    SELECT *, sum(0.01 + context_length * 0.00001) OVER (PARTITION BY subscription_id ORDER BY request_time, ai_request_id
                                                         ROWS UNBOUNDED PRECEDING) AS total
    FROM placed
)
SELECT subscription_id, CAST(level AS INTEGER) AS level_pct, ai_request_id, request_time AS reached_at,
       CAST(total AS DECIMAL(20, 5)) AS accumulated_cost
FROM running, (VALUES (25), (50), (100)) l(level)
WHERE total * 100 >= price * level
QUALIFY row_number() OVER (PARTITION BY subscription_id, level ORDER BY request_time, ai_request_id) = 1
