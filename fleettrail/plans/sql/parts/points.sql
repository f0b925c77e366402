-- The distinct, plausible points of real trips, with their cell and their place in the track.
SELECT *, floor(longitude * 400)::BIGINT AS cell_x, floor(latitude * 500)::BIGINT AS cell_y,
       row_number() OVER (PARTITION BY trip_id ORDER BY tstamp, longitude, latitude, speed) AS seq
FROM (SELECT DISTINCT * FROM {{finite_rows}} WHERE trip_id > 0 AND speed BETWEEN 0 AND 45)
