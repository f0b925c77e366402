-- What each pair of date text and seconds means.
SELECT opd_date, act_time, pings, regexp_replace(opd_date, ':[0-9]{2}', '', 'g') AS date_token, service_date,
       strftime(DATE '2000-01-01' + to_seconds(in_range), '%H%M%S') AS clock, in_range >= 86400 AS next_day,
       service_date + to_seconds(in_range) AS tstamp
FROM (SELECT opd_date, act_time, if(act_time BETWEEN 0 AND 172799, act_time, NULL) AS in_range, count(*) AS pings
      FROM raw_pings
      WHERE opd_date IS NOT NULL AND act_time IS NOT NULL
      GROUP BY ALL), {{dated}}
