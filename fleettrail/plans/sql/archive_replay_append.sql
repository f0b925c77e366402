-- The stored facts and those of the raw pings.
SELECT *, trip_id IN (SELECT trip_id FROM stored_trips UNION SELECT trip_id FROM {{trips_from_pings}}) AS has_trip
FROM (FROM stored_breadcrumbs UNION ALL SELECT * EXCLUDE (service_date) FROM {{raw_facts}})
