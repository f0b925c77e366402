-- The stored trips whose service is not that of the day on which they began.
SELECT trip_id, (min(tstamp) - INTERVAL 4 HOURS)::DATE AS service_date,
       route_id IS NOT DISTINCT FROM -1 AS is_placeholder, service_key,
       if(isodow(service_date) <= 5, 'Weekday', dayname(service_date)) AS calendar_key
FROM stored_trips JOIN stored_breadcrumbs USING (trip_id)
WHERE trip_id > 0
GROUP BY trip_id, route_id, service_key
HAVING service_key IS DISTINCT FROM calendar_key
