-- Each vehicle's daily distance by odometer and by GPS.
WITH timed AS {{ping_speed}}
SELECT vehicle_id, service_date, count(*) AS step_count, count(DISTINCT trip_id) AS trips,
       sum(delta_seconds)::BIGINT AS tracked_seconds, sum(delta_meters)::BIGINT AS odometer_meters,
       sum(gps) AS gps_meters, odometer_meters / nullif(gps_meters, 0) AS odometer_ratio
FROM (SELECT b.*, 2 * 6371000 * asin(sqrt(
                 pow(sin(radians(a.latitude - b.latitude) / 2), 2)
                 + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(a.longitude - b.longitude) / 2), 2))) AS gps
      FROM timed a JOIN timed b USING (service_date, trip_id)
      WHERE b.seq = a.seq + 1 AND trip_id <> -1)
WHERE delta_seconds BETWEEN 1 AND 120 AND delta_meters BETWEEN 0 AND 45 * delta_seconds AND gps <= 45 * delta_seconds
GROUP BY 1, 2
