-- Every pass through the downtown crossing.
WITH inside AS (FROM {{points}} WHERE longitude BETWEEN -122.655 AND -122.645 AND latitude BETWEEN 45.506 AND 45.514),
     numbered AS (SELECT b.*, count(*) FILTER (a.seq IS NULL) OVER (PARTITION BY b.trip_id ORDER BY b.seq) AS pass_no
                  FROM inside b LEFT JOIN inside a
                    ON a.trip_id = b.trip_id AND a.seq = b.seq - 1 AND epoch(b.tstamp - a.tstamp) <= 300)
SELECT trip_id, pass_no, min(tstamp) AS entered_at, max(tstamp) AS left_at, count(*) AS points,
       avg(speed) AS mean_speed,
       CASE sign(arg_max(longitude, seq) - arg_min(longitude, seq)) WHEN 1 THEN 'east' WHEN -1 THEN 'west' END
           AS heading
FROM numbered
GROUP BY 1, 2
