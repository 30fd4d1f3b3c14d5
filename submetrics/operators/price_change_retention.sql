-- Terms that ended in each month around a price change, and how many their user renewed within 30 days.
WITH changes AS (
    SELECT p.*, (SELECT q.price FROM plan_price q
                 WHERE q.plan_id = p.plan_id AND q.billing_interval = p.billing_interval
                   AND q.currency_code = p.currency_code AND q.effective_date < p.effective_date
                 ORDER BY q.effective_date DESC, q.plan_price_id DESC LIMIT 1) AS old_price
    FROM plan_price p
), terms AS (
    SELECT s.*, pp.plan_id, pp.billing_interval, pp.currency_code
    FROM subscription s JOIN plan_price pp USING (plan_price_id) WHERE s.plan_end_date > s.plan_start_date
), ended AS (
    SELECT e.*, EXISTS (SELECT 1 FROM terms n WHERE n.user_account_id = e.user_account_id AND n.plan_id = e.plan_id
                          AND n.plan_start_date >= e.plan_end_date
                          AND n.plan_start_date < e.plan_end_date + INTERVAL 30 DAY) AS renewed
    FROM terms e
)
SELECT c.plan_price_id, CAST(m AS INTEGER) AS months_from_change, c.old_price, c.price AS new_price,
       count(e.subscription_id) AS ending_terms, count(*) FILTER (WHERE e.renewed) AS renewed_terms,
       count(*) FILTER (WHERE e.renewed) / nullif(count(e.subscription_id), 0) AS renewal_rate
FROM changes c CROSS JOIN range(-3, 3) r(m)
LEFT JOIN ended e ON e.plan_id = c.plan_id AND e.billing_interval = c.billing_interval AND e.currency_code = c.currency_code
    AND e.plan_end_date >= c.effective_date + to_months(CAST(m AS INTEGER))
    AND e.plan_end_date < c.effective_date + to_months(CAST(m + 1 AS INTEGER))
WHERE c.old_price <> c.price GROUP BY ALL
