-- The trips with several records in one day's folder.
WITH events AS (FROM stop_events)
SELECT folder_date, trip_id, count(*) AS record_count, count(DISTINCT page_path) AS page_count,
       [name FOR name IN [if(count(DISTINCT route_number) > 1, 'route_number', NULL),
                          if(count(DISTINCT vehicle_number) > 1, 'vehicle_number', NULL),
                          if(count(DISTINCT service_key) > 1, 'service_key', NULL),
                          if(count(DISTINCT direction) > 1, 'direction', NULL)] IF name IS NOT NULL] AS differing,
       trip_id IN (SELECT trip_id FROM {{trips_from_stops}}) AS recovered
FROM {{page_records}}
GROUP BY 1, 2
HAVING count(*) > 1
