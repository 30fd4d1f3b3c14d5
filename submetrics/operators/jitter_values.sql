-- Context length plus an offset in [-100, 100] from u('ctx', id).
SELECT ai_request_id, context_length,
       context_length - 100 + CAST(floor(('0x' || substr(md5('ctx:' || CAST(ai_request_id AS VARCHAR)), 1, 8))::BIGINT * 201 / 4294967296.0) AS BIGINT)
FROM ai_request
