-- A warehouse built from saved files, by route, service and direction.
WITH valid AS (FROM {{ping_file_scan}}, {{verdict}} WHERE reject_reason IS NULL), known AS {{trips_from_html}}
SELECT route_id, service_key, direction, count(DISTINCT trip_id) AS trips, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT f.trip_id) AS trips_with_facts, count(speed) AS facts,
       min(tstamp) AS first_tstamp, max(tstamp) AS last_tstamp, max(speed) AS max_speed
FROM {{trips_with_placeholders}} LEFT JOIN {{facts}} f USING (trip_id)
GROUP BY ALL
