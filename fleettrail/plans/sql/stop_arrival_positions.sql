-- Every call with the bus's last reported position.
SELECT DISTINCT ON (c.service_date, c.trip_id, seq) c.* EXCLUDE (reports), longitude, latitude, speed,
       date_sub('second', tstamp, arrival) AS age_seconds
FROM {{stop_arrival_times}} c
LEFT JOIN {{raw_facts}} f
  ON f.service_date = c.service_date AND f.trip_id = c.trip_id
 AND tstamp BETWEEN arrival - INTERVAL 60 SECONDS AND arrival
ORDER BY tstamp DESC
