-- Category by cumulative weights 0.80, 0.95, 1.0 against u('tier', id).
SELECT user_account_id,
       CASE WHEN ('0x' || substr(md5('tier:' || CAST(user_account_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.80 THEN 'free'
            WHEN ('0x' || substr(md5('tier:' || CAST(user_account_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.95 THEN 'pro_monthly'
            ELSE 'pro_yearly' END
FROM user_account
