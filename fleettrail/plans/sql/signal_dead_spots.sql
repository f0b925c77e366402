-- The cells in which buses fell silent for over a minute, and whether several did.
WITH timed AS {{ping_speed}}
SELECT floor(a.longitude * 400)::BIGINT AS cell_x, floor(a.latitude * 500)::BIGINT AS cell_y, count(*) AS steps,
       count(*) FILTER (b.delta_seconds > 60) AS gaps,
       count(DISTINCT a.vehicle_id) FILTER (b.delta_seconds > 60) AS silent_vehicles, gaps / steps AS gap_share,
       silent_vehicles >= 2 AS dead_spot
FROM timed a JOIN timed b USING (service_date, trip_id)
WHERE b.seq = a.seq + 1 AND b.delta_seconds > 0 AND trip_id <> -1
GROUP BY 1, 2
HAVING gaps > 0
