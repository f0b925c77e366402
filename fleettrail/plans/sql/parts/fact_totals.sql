-- The facts of `valid`, which the enclosing query defines, per service date and trip.
SELECT service_date, trip_id, count(*) AS facts, min(tstamp) AS first_tstamp, max(tstamp) AS last_tstamp,
       min(speed) AS min_speed, max(speed) AS max_speed
FROM {{facts}}
GROUP BY ALL
