-- The trip table after stop data has replaced placeholders.
SELECT DISTINCT ON (trip_id) * EXCLUDE (precedence)
FROM (SELECT *, 'kept' AS outcome, if(route_id = -1, 3, 1) AS precedence FROM stored_trips
      UNION ALL
      SELECT * EXCLUDE (folder_date), if(trip_id IN (SELECT trip_id FROM stored_trips), 'upgraded', 'inserted'), 2
      FROM {{trips_from_stops}})
ORDER BY precedence
