-- The undecodable messages of both topics.
SELECT *, if(coalesce(payload, '') = '', 'empty', 'undecodable') AS reason
FROM (SELECT DISTINCT 'pings' AS topic, * FROM ping_messages ANTI JOIN {{received_pings}} USING (message_id)
      UNION ALL
      SELECT 'stops', message_id, published_at, payload FROM {{received_stops}} WHERE items IS NULL)
