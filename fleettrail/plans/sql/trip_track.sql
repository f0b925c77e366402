-- The track of each route's best-recorded trip.
WITH track AS (SELECT DISTINCT * FROM stored_breadcrumbs WHERE isfinite(speed)),
     best AS (SELECT DISTINCT ON (route_id) route_id, trip_id
              FROM track JOIN stored_trips USING (trip_id)
              WHERE route_id <> -1 GROUP BY 1, 2 ORDER BY count(*) DESC, trip_id)
SELECT route_id, trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY tstamp, longitude, latitude, speed) AS seq,
       tstamp, longitude, latitude, speed
FROM track JOIN best USING (trip_id)
