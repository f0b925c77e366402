-- The sequences of stops that each route runs in each direction.
WITH runs AS (
    SELECT route_id, direction, service_date, list(location_id ORDER BY seq) AS stops
    FROM (FROM {{stop_arrival_times}}
          QUALIFY location_id IS DISTINCT FROM lag(location_id) OVER (PARTITION BY service_date, trip_id ORDER BY seq))
    JOIN {{trips_from_stops}} USING (trip_id)
    GROUP BY route_id, direction, service_date, trip_id),
patterns AS (
    SELECT route_id, direction, row_number() OVER line::INT AS pattern_no, stops, count(*) AS runs,
           min(service_date) AS first_date, max(service_date) AS last_date, first_value(stops) OVER line AS usual
    FROM runs
    GROUP BY route_id, direction, stops
    WINDOW line AS (PARTITION BY route_id, direction ORDER BY count(*) DESC, len(stops) DESC, stops))
SELECT * EXCLUDE (usual),
       list_sort(list_distinct([stop FOR stop IN usual IF NOT list_contains(stops, stop)])) AS skipped_stops,
       list_sort(list_distinct([stop FOR stop IN stops IF NOT list_contains(usual, stop)])) AS extra_stops
FROM patterns
