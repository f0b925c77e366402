-- The facts in the city centre.
SELECT service_date, trip_id, tstamp, longitude, latitude, speed
FROM {{raw_facts}}
WHERE longitude BETWEEN -122.70 AND -122.60 AND latitude BETWEEN 45.48 AND 45.54
