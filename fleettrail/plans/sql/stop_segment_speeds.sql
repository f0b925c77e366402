-- Travel time and speed between successive stops.
SELECT from_stop, to_stop, count(*) AS hops, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
       sum(found)::BIGINT AS readings, sum(speed_sum) / sum(found) AS mean_speed
FROM (SELECT h.*, count(speed) AS found, sum(speed) AS speed_sum
      FROM {{hops}} h
      LEFT JOIN (FROM {{raw_facts}} WHERE speed BETWEEN 0 AND 45) f
        ON f.service_date = h.service_date AND f.trip_id = h.trip_id AND tstamp > left_at AND tstamp <= reached_at
      GROUP BY ALL)
GROUP BY 1, 2
