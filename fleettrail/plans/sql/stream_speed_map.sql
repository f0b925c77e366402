-- Speeds of the ping topic by cell and hour.
SELECT floor(longitude * 400)::BIGINT AS cell_x, floor(latitude * 500)::BIGINT AS cell_y,
       date_trunc('hour', tstamp) AS hour_start, count(*) AS points, count(*) FILTER (speed < 4) AS slow_points,
       avg(speed) AS mean_speed
FROM {{ping_stream_load}}
WHERE speed BETWEEN 0 AND 45
GROUP BY ALL
