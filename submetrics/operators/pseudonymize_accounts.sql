-- Personal fields replaced by values derived from the account id.
SELECT user_account_id,
       'user_' || CASE WHEN length(CAST(user_account_id AS VARCHAR)) >= 14 THEN substr(CAST(user_account_id AS VARCHAR), 1, 14)
                       ELSE lpad(CAST(user_account_id AS VARCHAR), 14, '0') END,
       'user_' || CASE WHEN length(CAST(user_account_id AS VARCHAR)) >= 14 THEN substr(CAST(user_account_id AS VARCHAR), 1, 14)
                       ELSE lpad(CAST(user_account_id AS VARCHAR), 14, '0') END || '@example.com',
       'hash_' || md5(CAST(user_account_id AS VARCHAR)),
       CASE WHEN telephone IS NOT NULL THEN '+1555' || CASE WHEN length(CAST(user_account_id AS VARCHAR)) >= 7
            THEN substr(CAST(user_account_id AS VARCHAR), 1, 7) ELSE lpad(CAST(user_account_id AS VARCHAR), 7, '0') END END,
       created_date, last_login_date
FROM user_account
