-- Each ping message that decodes, once.
SELECT * EXCLUDE (item)
FROM (SELECT DISTINCT message_id, published_at, try_cast(payload AS JSON) AS item FROM ping_messages), {{ping_fields}}
WHERE json_type(item) = 'OBJECT'
