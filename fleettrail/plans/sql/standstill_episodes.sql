-- Standstills of a minute or more.
WITH still AS (FROM {{points}} WHERE speed < 0.5),
     numbered AS (SELECT b.*, count(*) FILTER (a.seq IS NULL) OVER (PARTITION BY b.trip_id ORDER BY b.seq) AS episode
                  FROM still b LEFT JOIN still a
                    ON a.trip_id = b.trip_id AND a.seq = b.seq - 1 AND epoch(b.tstamp - a.tstamp) <= 60)
SELECT trip_id, min(tstamp) AS started_at, max(tstamp) AS ended_at,
       date_sub('second', started_at, ended_at) AS duration_seconds, count(*) AS points,
       avg(longitude) AS longitude, avg(latitude) AS latitude
FROM numbered
GROUP BY trip_id, episode
HAVING duration_seconds >= 60
