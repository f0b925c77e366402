-- What each page says about each trip in `events`, which the enclosing query defines.
SELECT DISTINCT folder_date, page_path, try_cast(trip_id AS BIGINT) AS trip_id,
       route_number, vehicle_number, service_key, direction
FROM events
WHERE regexp_full_match(trip_id, '-?[0-9]{1,18}') AND try_cast(trip_id AS BIGINT) <> -1
  AND COLUMNS(['route_number', 'vehicle_number', 'service_key', 'direction']) IS NOT NULL
