-- Speeds by route, direction, service and hour.
SELECT route_id, direction, service_key, hour(tstamp)::INT AS hour_of_day, count(*) AS points,
       count(DISTINCT trip_id) AS trips, avg(speed) AS mean_speed,
       quantile_cont(speed, 0.15) AS p15, quantile_cont(speed, 0.5) AS p50, quantile_cont(speed, 0.85) AS p85
FROM {{route_points}}
WHERE direction IS NOT NULL AND service_key IS NOT NULL
GROUP BY ALL
