-- The time between successive buses at each stop.
SELECT route_id, direction, location_id, count(*) AS headways, min(seconds) AS min_seconds,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds, count(*) FILTER (seconds < 120) AS bunched
FROM (SELECT *, date_sub('second', lag(arrival) OVER stop_day, arrival) AS seconds
      FROM (SELECT route_id, direction, location_id, service_date, trip_id, min(arrival) AS arrival
            FROM {{stop_arrival_times}} JOIN {{trips_from_stops}} USING (trip_id) GROUP BY ALL)
      WINDOW stop_day AS (PARTITION BY route_id, direction, location_id, service_date ORDER BY arrival))
WHERE seconds IS NOT NULL
GROUP BY ALL
