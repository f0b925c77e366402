-- The service date, time and first failed rule of the ping in the enclosing query.
SELECT service_date,
       CASE WHEN act_time BETWEEN 0 AND 172799 THEN service_date + to_seconds(act_time) END AS tstamp,
       CASE WHEN list_count([event_no_trip, event_no_stop, length(opd_date), vehicle_id, meters, act_time,
                             gps_longitude, gps_latitude, gps_satellites, gps_hdop]) < 10 THEN 'required'
            WHEN vehicle_id NOT IN (SELECT r.vehicle_id FROM vehicle_roster r WHERE r.vehicle_id IS NOT NULL)
                THEN 'roster'
            WHEN meters < 0 THEN 'odometer'
            WHEN gps_longitude NOT BETWEEN -124 AND -122 THEN 'longitude'
            WHEN gps_latitude NOT BETWEEN 45 AND 46 THEN 'latitude'
            WHEN gps_hdop > 20 AND gps_satellites < 2 THEN 'gps_quality'
            WHEN event_no_trip = 0 THEN 'trip_number'
            WHEN event_no_stop = 0 THEN 'stop_number'
            WHEN service_date IS NULL THEN 'date'
            WHEN act_time NOT BETWEEN 0 AND 172799 THEN 'time_range' END AS reject_reason
FROM {{dated}}
