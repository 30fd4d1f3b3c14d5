-- The six guards a rebuild depends on.
SELECT 'free_plan', EXISTS (SELECT 1 FROM plan WHERE plan_name = 'Free')
UNION ALL SELECT 'free_monthly_price', EXISTS (SELECT 1 FROM plan_price pp JOIN plan p USING (plan_id) WHERE pp.is_enabled AND p.plan_name = 'Free' AND pp.billing_interval = 'monthly')
UNION ALL SELECT 'pro_monthly_price', EXISTS (SELECT 1 FROM plan_price pp JOIN plan p USING (plan_id) WHERE pp.is_enabled AND p.plan_name = 'Pro' AND pp.billing_interval = 'monthly')
UNION ALL SELECT 'pro_yearly_price', EXISTS (SELECT 1 FROM plan_price pp JOIN plan p USING (plan_id) WHERE pp.is_enabled AND p.plan_name = 'Pro' AND pp.billing_interval = 'yearly')
UNION ALL SELECT 'users_present', EXISTS (SELECT 1 FROM user_account)
UNION ALL SELECT 'settings_present', EXISTS (SELECT 1 FROM document_setting)
