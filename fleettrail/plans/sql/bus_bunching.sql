-- The pairs of trips that ran nose to tail.
WITH routed AS {{route_points}}
SELECT trip_a, trip_b, route_id, direction, count(*) AS meetings, min(tstamp) AS first_met, min(meters) AS min_meters
FROM (SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, route_id, direction, a.tstamp,
             2 * 6371000 * asin(sqrt(
                 pow(sin(radians(a.latitude - b.latitude) / 2), 2)
                 + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(a.longitude - b.longitude) / 2), 2))) AS meters
      FROM routed a JOIN routed b USING (route_id, direction)
      WHERE a.trip_id < b.trip_id
        AND b.tstamp BETWEEN a.tstamp - INTERVAL 30 SECONDS AND a.tstamp + INTERVAL 30 SECONDS)
WHERE meters <= 150
GROUP BY ALL
