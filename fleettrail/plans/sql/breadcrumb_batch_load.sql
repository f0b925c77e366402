-- The facts of the ping files, with their trip's route and vehicle.
WITH valid AS (FROM {{ping_file_scan}}, {{verdict}} WHERE reject_reason IS NULL), known AS (FROM stored_trips)
SELECT f.*, route_id, vehicle_id
FROM {{facts}} f JOIN {{trips_with_placeholders}} USING (trip_id)
