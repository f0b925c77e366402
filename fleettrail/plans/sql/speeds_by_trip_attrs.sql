-- The main route outbound at the weekday evening peak.
SELECT trip_id, vehicle_id, tstamp, longitude, latitude, speed
FROM stored_breadcrumbs JOIN stored_trips USING (trip_id)
WHERE route_id = 301 AND service_key = 'Weekday' AND direction = 'Out' AND hour(tstamp) IN (16, 17) AND isfinite(speed)
