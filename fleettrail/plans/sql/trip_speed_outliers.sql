-- Whether each trip ran unusually slow or fast for its route.
SELECT *, CASE WHEN count(*) OVER (PARTITION BY route_id) < 5 OR route_spread = 0 THEN 'unknown'
               WHEN route_speed - trip_speed > 4.4478 * route_spread THEN 'slow'
               WHEN trip_speed - route_speed > 4.4478 * route_spread THEN 'fast' ELSE 'usual' END AS verdict
FROM (SELECT *, quantile_disc(abs(trip_speed - route_speed), 0.5) OVER (PARTITION BY route_id) AS route_spread
      FROM (SELECT *, quantile_disc(trip_speed, 0.5) OVER (PARTITION BY route_id) AS route_speed
            FROM (SELECT trip_id, route_id, quantile_disc(speed, 0.5) AS trip_speed
                  FROM {{route_points}} GROUP BY ALL HAVING count(*) >= 10)))
