-- One valid ping per vehicle and second.
SELECT vehicle_id, service_date, act_time, event_no_trip, meters, event_no_stop, gps_longitude, gps_latitude,
       count(*) OVER moment AS copies,
       count(DISTINCT (event_no_trip, meters, event_no_stop, gps_longitude, gps_latitude)) OVER moment > 1
           AS conflicting
FROM {{valid_pings}}
WINDOW moment AS (PARTITION BY vehicle_id, service_date, act_time)
QUALIFY row_number() OVER (moment ORDER BY event_no_trip, meters, event_no_stop, gps_longitude, gps_latitude) = 1
