-- Each stop message once, with its `items`, which are null for a dead letter.
SELECT message_id, published_at, payload, items
FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS outer_doc,
             CASE WHEN json_type(outer_doc) = 'VARCHAR' THEN outer_doc ->> '$' END AS body
      FROM stop_messages), {{json_objects}}
