-- Every track on a 30-second clock.
WITH kept AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY tstamp) AS place
              FROM (SELECT DISTINCT ON (trip_id, tstamp) * FROM {{points}} ORDER BY seq))
SELECT trip_id, tstamp AS tick, longitude, latitude, speed, true AS observed
FROM kept WHERE epoch_us(tstamp) % 30000000 = 0
UNION ALL
SELECT a.trip_id, tick, a.longitude + share * (b.longitude - a.longitude),
       a.latitude + share * (b.latitude - a.latitude), a.speed + share * (b.speed - a.speed), false
FROM kept a JOIN kept b ON a.trip_id = b.trip_id AND b.place = a.place + 1, range(30, 150, 30) ahead(seconds),
     (SELECT time_bucket(INTERVAL 30 SECONDS, a.tstamp) + to_seconds(seconds) AS tick,
             epoch(tick - a.tstamp) / epoch(b.tstamp - a.tstamp) AS share)
WHERE epoch(b.tstamp - a.tstamp) <= 120 AND tick < b.tstamp
