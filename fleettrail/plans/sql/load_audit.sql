-- What each stage of a load receives, keeps, offers and adds.
WITH by_pings AS {{trips_from_pings}}, by_stops AS {{trips_from_stops}}
SELECT 'pings_read' AS measure, count(*) AS total FROM raw_pings
UNION ALL SELECT 'pings_valid', count(*) FROM {{valid_pings}}
UNION ALL SELECT 'pings_rejected', count(reject_reason) FROM {{checked_pings}}
UNION ALL SELECT 'facts_loaded', count(*) FROM {{raw_facts}}
UNION ALL SELECT 'ping_trips_offered', count(*) FROM by_pings
UNION ALL SELECT 'ping_trips_new', count(*) FROM by_pings WHERE is_new
UNION ALL SELECT 'stop_pages_read', count(DISTINCT page_path) FROM stop_events
UNION ALL SELECT 'stop_rows_read', count(*) FROM stop_events
UNION ALL SELECT 'stop_trips_offered', count(*) FROM by_stops
UNION ALL SELECT 'stop_trips_new', count(*) FROM by_stops ANTI JOIN stored_trips USING (trip_id)
UNION ALL SELECT 'trips_after_load', count(DISTINCT trip_id)
          FROM (FROM stored_trips UNION ALL BY NAME FROM by_pings UNION ALL BY NAME FROM by_stops)
