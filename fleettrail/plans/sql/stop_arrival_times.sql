-- Every call of a trip at a stop.
SELECT service_date, trip_id,
       row_number() OVER (PARTITION BY service_date, trip_id ORDER BY arrival, location_id) AS seq,
       location_id, arrival, reports
FROM (SELECT page_date AS service_date, try_cast(trip_id AS BIGINT) AS trip_id, location_id,
             page_date + to_seconds(arrive_time) AS arrival, count(*) AS reports
      FROM stop_events
      WHERE page_date IS NOT NULL AND location_id IS NOT NULL AND arrive_time BETWEEN 0 AND 172799
        AND regexp_full_match(trip_id, '[0-9]{1,18}')
      GROUP BY 1, 2, 3, 4)
WHERE trip_id > 0
