-- Setting at position floor(u('setting', id) * S) + 1 in id order.
WITH s AS (SELECT document_setting_id, row_number() OVER (ORDER BY document_setting_id) AS pos FROM document_setting),
n AS (SELECT count(*) AS size FROM document_setting)
SELECT d.document_metadata_id, s.document_setting_id
FROM document_metadata d, n
JOIN s ON s.pos = CAST(floor(('0x' || substr(md5('setting:' || CAST(d.document_metadata_id AS VARCHAR)), 1, 8))::BIGINT * n.size / 4294967296.0) AS BIGINT) + 1
