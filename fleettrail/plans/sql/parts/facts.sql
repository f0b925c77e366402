-- The facts of the pings in `valid`, which the enclosing query defines.
SELECT tstamp, latitude, longitude, speed, trip_id, service_date
FROM {{speeds}}
WHERE speed IS NOT NULL AND trip_id <> -1
