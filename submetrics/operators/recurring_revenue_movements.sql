-- Each user's yearly rate at every first midnight, compared with the one a month later.
WITH midnights AS (
    SELECT CAST(m AS DATE) AS m FROM range((SELECT date_trunc('month', min(plan_start_date)) FROM subscription),
                                           TIMESTAMP '2025-01-02', INTERVAL 1 MONTH) r(m)
), held AS (
    SELECT s.user_account_id AS u, pp.currency_code AS cur, m,
           arg_max(CASE WHEN billing_interval = 'yearly' THEN price ELSE price * 12 END,
                   (s.plan_start_date, s.subscription_id)) AS rate
    FROM subscription s JOIN plan_price pp USING (plan_price_id)
    JOIN midnights ON s.plan_start_date <= m AND m < s.plan_end_date
    WHERE price > 0 GROUP BY ALL
), payers AS (SELECT u, cur, min(m) AS first_m FROM held GROUP BY ALL
), steps AS (
    SELECT p.cur, p.first_m, x.m, coalesce(b.rate, 0) AS b, coalesce(a.rate, 0) AS a
    FROM payers p CROSS JOIN midnights x
    LEFT JOIN held b ON b.u = p.u AND b.cur = p.cur AND b.m = x.m
    LEFT JOIN held a ON a.u = p.u AND a.cur = p.cur AND a.m = x.m + INTERVAL 1 MONTH
    WHERE x.m <= DATE '2024-12-01'
      AND x.m + INTERVAL 1 MONTH >= (SELECT min(q.first_m) FROM payers q WHERE q.cur = p.cur)
)
SELECT m AS month_ref, cur AS currency_code, CAST(sum(b) AS DECIMAL(20, 2)) AS opening,
       CAST(sum(CASE WHEN b = 0 AND first_m > m THEN a ELSE 0 END) AS DECIMAL(20, 2)) AS "new",
       CAST(sum(CASE WHEN b = 0 AND first_m <= m THEN a ELSE 0 END) AS DECIMAL(20, 2)) AS returned,
       CAST(sum(CASE WHEN b > 0 AND a > b THEN a - b ELSE 0 END) AS DECIMAL(20, 2)) AS expansion,
       CAST(sum(CASE WHEN a > 0 AND b > a THEN b - a ELSE 0 END) AS DECIMAL(20, 2)) AS contraction,
       CAST(sum(CASE WHEN a = 0 THEN b ELSE 0 END) AS DECIMAL(20, 2)) AS churned,
       CAST(sum(a) AS DECIMAL(20, 2)) AS closing
FROM steps GROUP BY ALL
