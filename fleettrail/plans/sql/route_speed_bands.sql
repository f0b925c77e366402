-- Points per colour band by route and direction, with totals.
SELECT ['direction', 'route', NULL, 'network'][grouping(route_id, direction) + 1] AS grain, route_id, direction,
       count(*) AS points, count(DISTINCT trip_id) AS trips, avg(speed) AS mean_speed,
       count(*) FILTER (speed < 4) AS band_0, count(*) FILTER (speed >= 4 AND speed < 7) AS band_4,
       count(*) FILTER (speed >= 7 AND speed < 10) AS band_7, count(*) FILTER (speed >= 10 AND speed < 15) AS band_10,
       count(*) FILTER (speed >= 15 AND speed < 20) AS band_15, count(*) FILTER (speed >= 20) AS band_20
FROM {{route_points}}
GROUP BY ROLLUP (route_id, direction)
HAVING count(*) > 0
