-- The first published valid ping of each vehicle and second.
SELECT DISTINCT ON (vehicle_id, service_date, act_time)
       vehicle_id, service_date, act_time, message_id, event_no_trip, meters, gps_longitude, gps_latitude
FROM {{valid_messages}}
ORDER BY published_at, message_id
