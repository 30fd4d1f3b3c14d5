-- Enabled prices sharing plan and interval with another enabled price.
SELECT 'plan_price' AS table_name, 'ux_plan_price_one_active_per_interval' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS offending_rows FROM (SELECT plan_id, billing_interval, count(*) AS n FROM plan_price WHERE is_enabled GROUP BY 1, 2)
