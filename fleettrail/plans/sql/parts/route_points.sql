-- The points of trips with a real route.
SELECT * FROM {{points}} JOIN stored_trips USING (trip_id) WHERE route_id <> -1
