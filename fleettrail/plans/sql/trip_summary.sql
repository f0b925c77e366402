-- When each trip ran, how far and how fast.
WITH track AS {{points}}
SELECT b.trip_id, route_id, vehicle_id, min(b.tstamp) AS started_at, max(b.tstamp) AS ended_at,
       date_sub('second', started_at, ended_at) AS duration_seconds, count(*) AS points, avg(b.speed) AS mean_speed,
       max(b.speed) AS max_speed,
       coalesce(sum(2 * 6371000 * asin(sqrt(
           pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))), 0) AS gps_meters
FROM track b
LEFT JOIN track a ON a.trip_id = b.trip_id AND a.seq = b.seq - 1
LEFT JOIN stored_trips t ON t.trip_id = b.trip_id
GROUP BY 1, 2, 3
