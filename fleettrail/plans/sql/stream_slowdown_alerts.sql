-- The trips and ten-minute windows of the ping topic that ran at under half the usual speed.
WITH usual AS (SELECT cell_x, cell_y, avg(speed) AS usual FROM {{points}} GROUP BY ALL HAVING count(*) >= 10)
SELECT trip_id, time_bucket(INTERVAL 10 MINUTE, tstamp) AS window_start, count(*) AS readings,
       avg(longitude) AS longitude, avg(latitude) AS latitude, avg(speed) AS mean_speed, avg(usual) AS usual_speed
FROM {{ping_stream_load}} JOIN usual ON cell_x = floor(longitude * 400) AND cell_y = floor(latitude * 500)
WHERE speed BETWEEN 0 AND 45
GROUP BY 1, 2
HAVING count(*) >= 5 AND avg(speed) < avg(usual) / 2
