-- Readings and speeds by day and service.
SELECT tstamp::DATE AS reading_date, coalesce(service_key, 'Unknown') AS service_key, count(*) AS readings,
       count(DISTINCT trip_id) AS trips, count(DISTINCT vehicle_id) AS vehicles,
       max(speed) FILTER (isfinite(speed)) AS max_speed
FROM stored_breadcrumbs LEFT JOIN stored_trips USING (trip_id)
GROUP BY 1, 2
