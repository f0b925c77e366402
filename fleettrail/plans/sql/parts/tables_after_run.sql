-- Every trip with its facts, from the messages before the end of `run`, which the enclosing query defines.
WITH ping_messages AS (SELECT all_pings.* FROM all_pings, run WHERE published_at < ends_at),
     stop_messages AS (SELECT all_stops.* FROM all_stops, run WHERE published_at < ends_at)
SELECT trip_id, route_id, vehicle_id, service_key, direction, tstamp, latitude, longitude, speed
FROM {{dual_stream_trips}} LEFT JOIN {{ping_stream_load}} USING (trip_id)
