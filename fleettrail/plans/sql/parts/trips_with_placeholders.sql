-- The trips in `known`, plus placeholders for the others in `valid`. The enclosing query defines both.
SELECT trip_id, route_id, vehicle_id, service_key, direction FROM known
UNION ALL
SELECT event_no_trip, -1, first(vehicle_id ORDER BY file_path, tstamp, meters, vehicle_id), 'Weekday', 'Out'
FROM valid
WHERE event_no_trip <> -1 AND event_no_trip NOT IN (SELECT trip_id FROM known)
GROUP BY 1
