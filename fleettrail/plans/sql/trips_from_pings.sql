-- A placeholder for every trip among the valid pings.
SELECT event_no_trip AS trip_id, -1::BIGINT AS route_id,
       first(v.vehicle_id ORDER BY tstamp, meters, v.vehicle_id) AS vehicle_id, 'Weekday' AS service_key,
       'Out' AS direction, event_no_trip NOT IN (SELECT s.trip_id FROM stored_trips s) AS is_new
FROM {{valid_pings}} v
WHERE event_no_trip <> -1
GROUP BY event_no_trip
