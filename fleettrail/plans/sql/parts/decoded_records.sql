-- The rows of `records`, which the enclosing query defines, in the words of the trip table.
SELECT trip_id, route_number AS route_id, vehicle_number AS vehicle_id,
       CASE service_key WHEN 'W' THEN 'Weekday' WHEN 'M' THEN 'Weekday' WHEN 'S' THEN 'Saturday'
                        WHEN 'U' THEN 'Sunday' ELSE service_key END AS service_key,
       CASE direction WHEN 0 THEN 'Out' WHEN 1 THEN 'Back' ELSE direction::VARCHAR END AS direction,
       * EXCLUDE (trip_id, route_number, vehicle_number, service_key, direction)
FROM records
