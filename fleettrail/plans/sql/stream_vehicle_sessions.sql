-- Each vehicle's spells of activity.
SELECT vehicle_id, min(tstamp) AS session_start, max(tstamp) AS session_end, count(*) AS pings,
       count(DISTINCT event_no_trip) FILTER (event_no_trip <> -1) AS trips
FROM (SELECT *, count(*) FILTER (silence > 600) OVER (PARTITION BY vehicle_id ORDER BY tstamp) AS session_no
      FROM (SELECT *, epoch(tstamp - lag(tstamp) OVER (PARTITION BY vehicle_id ORDER BY tstamp)) AS silence
            FROM {{valid_messages}}))
GROUP BY vehicle_id, session_no
