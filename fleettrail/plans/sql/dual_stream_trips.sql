-- The trip table that both topics keep.
SELECT DISTINCT ON (trip_id) * EXCLUDE (precedence)
FROM (SELECT *, 'stored' AS origin, if(route_id = -1, 3, 1) AS precedence FROM stored_trips
      UNION ALL
      SELECT *, 'stops', 2 FROM {{trips_from_stop_topic}}
      UNION ALL
      SELECT event_no_trip, -1, first(vehicle_id ORDER BY published_at, message_id), 'Weekday', 'Out', 'pings', 4
      FROM {{valid_messages}} WHERE event_no_trip <> -1 GROUP BY 1)
ORDER BY precedence
