-- Overlapping trips and layovers of each vehicle.
WITH spans AS (SELECT trip_id, vehicle_id, min(tstamp) AS started_at, max(tstamp) AS ended_at
               FROM stored_trips JOIN stored_breadcrumbs USING (trip_id)
               WHERE trip_id > 0 AND vehicle_id IS NOT NULL GROUP BY ALL)
SELECT b.*, count(*) FILTER (a.started_at <= b.ended_at AND b.started_at <= a.ended_at) - 1 AS overlapping_trips,
       date_sub('second', max(a.ended_at) FILTER ((a.started_at, a.trip_id) < (b.started_at, b.trip_id)), b.started_at)
           AS layover_seconds
FROM spans b JOIN spans a ON a.vehicle_id = b.vehicle_id
GROUP BY 1, 2, 3, 4
