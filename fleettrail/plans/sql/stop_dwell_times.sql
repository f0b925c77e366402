-- How long buses stand at each stop, and how long they then drive.
WITH calls AS (SELECT *, lead(arrival) OVER (PARTITION BY service_date, trip_id ORDER BY seq) AS next_arrival
               FROM {{stop_arrival_times}}),
heard AS (SELECT c.service_date, trip_id, seq, tstamp, min(meters) AS meters
          FROM calls c JOIN {{valid_pings}} p ON p.service_date = c.service_date AND event_no_trip = trip_id
          WHERE tstamp >= arrival AND (next_arrival IS NULL OR tstamp < next_arrival)
          GROUP BY ALL),
stands AS (SELECT service_date, trip_id, seq, min(tstamp) AS first_heard, max(tstamp) AS stood_until
           FROM (FROM heard WINDOW so_far AS (PARTITION BY service_date, trip_id, seq ORDER BY tstamp)
                 QUALIFY min(meters) OVER so_far = max(meters) OVER so_far)
           GROUP BY ALL)
SELECT location_id, count(*) AS calls, count(dwell) AS measured_calls, count(*) FILTER (dwell > 0) AS standing_calls,
       avg(dwell) AS mean_dwell_seconds, max(dwell) AS max_dwell_seconds,
       avg(date_sub('second', arrival, next_arrival) - dwell) AS mean_drive_seconds
FROM (SELECT *, CASE WHEN date_sub('second', arrival, first_heard) <= 60
                     THEN if(stood_until = first_heard, 0, date_sub('second', arrival, stood_until)) END AS dwell
      FROM calls LEFT JOIN stands USING (service_date, trip_id, seq))
GROUP BY ALL
