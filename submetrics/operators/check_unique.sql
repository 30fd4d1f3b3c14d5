-- Rows repeating a non-NULL value of a unique column.
SELECT 'user_account' AS table_name, 'unique:username' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS offending_rows FROM (SELECT username, count(*) AS n FROM user_account WHERE username IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'user_account' AS table_name, 'unique:email' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS offending_rows FROM (SELECT email, count(*) AS n FROM user_account WHERE email IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'user_account' AS table_name, 'unique:telephone' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS offending_rows FROM (SELECT telephone, count(*) AS n FROM user_account WHERE telephone IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'plan' AS table_name, 'unique:plan_name' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS offending_rows FROM (SELECT plan_name, count(*) AS n FROM plan WHERE plan_name IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'feature' AS table_name, 'unique:feature_name' AS rule_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS offending_rows FROM (SELECT feature_name, count(*) AS n FROM feature WHERE feature_name IS NOT NULL GROUP BY 1)
