-- Deliveries and messages per topic and cycle.
SELECT topic, time_bucket(cycle, published_at, TIMESTAMP '1970-01-01') AS cycle_start,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages
FROM (SELECT 'pings' AS topic, INTERVAL 100 SECONDS AS cycle, * FROM ping_messages
      UNION ALL
      SELECT 'stops', INTERVAL 60 SECONDS, * FROM stop_messages)
GROUP BY ALL
