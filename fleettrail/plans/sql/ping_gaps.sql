-- Silences of over a minute inside trips.
WITH timed AS {{ping_speed}}
SELECT service_date, trip_id, a.tstamp AS gap_start, b.tstamp AS gap_end, b.delta_seconds AS gap_seconds,
       b.delta_meters AS gap_meters, a.vehicle_id, a.longitude, a.latitude
FROM timed a JOIN timed b USING (service_date, trip_id)
WHERE b.seq = a.seq + 1 AND b.delta_seconds > 60 AND trip_id <> -1
