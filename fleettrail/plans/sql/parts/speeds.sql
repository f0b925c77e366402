-- Order and speed of the pings in `valid`, which the enclosing query defines.
SELECT * REPLACE (if(seq = 1, lead(speed) OVER (PARTITION BY service_date, trip_id ORDER BY seq), speed) AS speed)
FROM (SELECT service_date, event_no_trip AS trip_id, row_number() OVER trip AS seq, vehicle_id, tstamp,
             gps_longitude AS longitude, gps_latitude AS latitude,
             meters - lag(meters) OVER trip AS delta_meters, act_time - lag(act_time) OVER trip AS delta_seconds,
             delta_meters / nullif(delta_seconds, 0) AS speed
      FROM valid
      WINDOW trip AS (PARTITION BY service_date, event_no_trip
                      ORDER BY act_time, meters, event_no_stop, gps_longitude, gps_latitude, vehicle_id))
