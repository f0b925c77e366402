-- The stored facts without repeats, infinite speeds and trip -1.
SELECT *, trip_id NOT IN (SELECT trip_id FROM stored_trips) AS orphan
FROM (SELECT *, count(*) AS copies FROM stored_breadcrumbs WHERE trip_id <> -1 AND isfinite(speed) GROUP BY ALL)
