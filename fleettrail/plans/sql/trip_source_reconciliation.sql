-- Trips seen in pings against trips seen in stop events.
SELECT trip_id, p.vehicle_id AS ping_vehicle_id, coalesce(pings, 0) AS valid_pings, s.vehicle_id AS stop_vehicle_id,
       s.route_id,
       CASE WHEN s.trip_id IS NULL THEN 'pings_only' WHEN p.trip_id IS NULL THEN 'stops_only'
            WHEN p.vehicle_id <> s.vehicle_id THEN 'vehicle_differs' ELSE 'matched' END AS status
FROM {{trips_from_pings}} p
JOIN (SELECT event_no_trip AS trip_id, count(*) AS pings FROM {{valid_pings}} GROUP BY 1) USING (trip_id)
FULL JOIN {{trips_from_stops}} s USING (trip_id)
