-- The waits for another route's next bus at each stop.
WITH calls AS (SELECT *, count(*) OVER (PARTITION BY location_id, route_id, direction) AS arrivals
               FROM {{stop_arrival_times}} JOIN {{trips_from_stops}} USING (trip_id))
SELECT location_id, from_route, from_direction, to_route, to_direction, arrivals, count(*) AS connections,
       min(wait) AS min_wait_seconds, avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM (SELECT location_id, a.route_id AS from_route, a.direction AS from_direction, b.route_id AS to_route,
             b.direction AS to_direction, a.arrivals, a.service_date, a.trip_id, a.seq,
             min(date_sub('second', a.arrival, b.arrival)) AS wait
      FROM calls a JOIN calls b USING (location_id)
      WHERE a.route_id <> b.route_id AND date_sub('second', a.arrival, b.arrival) BETWEEN 60 AND 3600
      GROUP BY ALL)
GROUP BY ALL
