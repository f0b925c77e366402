-- Each trip of the live path with its facts.
WITH listed AS (SELECT DISTINCT vehicle_id AS asked FROM vehicle_roster),
     sent AS (SELECT *, folder_date AS published_at, asked AS message_id
              FROM {{stop_page_rows}} JOIN listed ON file_path = folder_date || '/' || asked || '.html'),
     known AS {{message_trips}},
     valid AS (FROM (FROM {{ping_file_scan}} JOIN listed ON file_path[12:] = asked || '.json'), {{verdict}}
               WHERE reject_reason IS NULL)
SELECT trip_id, route_id, service_key, direction, trip_id IN (SELECT trip_id FROM known) AS from_stops,
       count(speed) AS facts, min(tstamp) AS first_tstamp, max(tstamp) AS last_tstamp, max(speed) AS max_speed
FROM {{trips_with_placeholders}} LEFT JOIN {{facts}} USING (trip_id)
GROUP BY 1, 2, 3, 4
