-- Quarantine reasons of ad events: missing user, unknown user, odd event type.
SELECT DISTINCT ad_impression_id, 'null_user' AS reason FROM ad_impression WHERE user_account_id IS NULL
UNION
SELECT DISTINCT ad_impression_id, 'unknown_user' FROM ad_impression a
WHERE user_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_account u WHERE u.user_account_id = a.user_account_id)
UNION
SELECT DISTINCT ad_impression_id, 'bad_event_type' FROM ad_impression
WHERE event_type IS NULL OR event_type NOT IN ('impression', 'click')
