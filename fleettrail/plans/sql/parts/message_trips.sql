-- The trips that the messages in `sent`, which the enclosing query defines, describe beyond doubt.
WITH records AS (
    SELECT try_cast(trip_id AS BIGINT) AS trip_id, route_number, vehicle_number, service_key, direction,
           published_at, message_id
    FROM sent
    WHERE regexp_full_match(trip_id, '[0-9]{1,18}') AND try_cast(trip_id AS BIGINT) > 0
      AND COLUMNS(['route_number', 'vehicle_number', 'service_key', 'direction']) IS NOT NULL)
SELECT DISTINCT ON (trip_id) * EXCLUDE (published_at, message_id)
FROM (FROM (SELECT DISTINCT * FROM {{decoded_records}})
      QUALIFY count(*) OVER (PARTITION BY published_at, message_id, trip_id) = 1)
ORDER BY published_at, message_id
