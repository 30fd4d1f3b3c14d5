-- Accounts whose u('ads', id) is below 0.65.
SELECT user_account_id FROM user_account
WHERE ('0x' || substr(md5('ads:' || CAST(user_account_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.65
