-- One row per ad event id.
SELECT DISTINCT ad_impression_id, user_account_id, event_type, impression_date FROM ad_impression
