-- Every plan with every feature and its limits.
SELECT p.plan_id, p.plan_name, f.feature_id, f.feature_name, coalesce(pf.is_enabled, false), pf.daily_limit, pf.monthly_limit
FROM plan p CROSS JOIN feature f LEFT JOIN (SELECT DISTINCT * FROM plan_feature) pf ON pf.plan_id = p.plan_id AND pf.feature_id = f.feature_id
