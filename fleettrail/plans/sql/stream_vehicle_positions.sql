-- Each vehicle's last known position.
SELECT DISTINCT ON (vehicle_id) vehicle_id, tstamp, event_no_trip AS trip_id, gps_longitude AS longitude,
       gps_latitude AS latitude, count(*) OVER (PARTITION BY vehicle_id) AS pings
FROM {{valid_messages}}
ORDER BY tstamp DESC, message_id DESC
